"""Headline metrics and breakdowns over fact rows.

Every function takes optional grouping keys ``by``: with none it analyses the
whole input; with, say, ``("slice_id",)`` it computes the same figures for every
slice at once, in one pass, instead of looping on the driver.

Money is summed as whole cents (``long``) and divided once, so totals do not
depend on partitioning; ratios are left unrounded.  Windows only ever run over
already aggregated rows (months, categories, regions, segments) or are
partitioned by ``by``.

Expressions are written as SQL text: each becomes one Catalyst expression,
which keeps plan construction cheap however many figures a report has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import AnalysisConfig
from orderlens.functions import exprs as X
from orderlens.session import join_by

Keys = Sequence[str]

E = F.expr


def over(by: Keys, order: str | None = None, frame: str | None = None) -> str:
    """SQL window clause partitioned by ``by``."""
    parts = []
    if by:
        parts.append("PARTITION BY " + ", ".join(f"`{b}`" for b in by))
    if order:
        parts.append("ORDER BY " + order)
    if frame:
        parts.append(frame)
    return "OVER (" + " ".join(parts) + ")"


def ratio_sql(num: str, den: str, scale: float = 1.0) -> str:
    return (f"CASE WHEN CAST(({den}) AS DOUBLE) != 0 "
            f"THEN {float(scale)} * CAST(({num}) AS DOUBLE) / CAST(({den}) AS DOUBLE) END")


def dollars_sql(c: str) -> str:
    return f"CAST(({c}) AS DOUBLE) / 100.0"


SUM_CENTS = "sum(CAST(rint(({c}) * 100.0) AS BIGINT))"
FLAGGED_COGS = "sum(CASE WHEN return_flag = 1 THEN CAST(rint(cogs * 100.0) AS BIGINT) ELSE 0 END)"


def sum_cents(c: str) -> str:
    return SUM_CENTS.format(c=c)


def top_n(df: DataFrame, by: Keys, order: str, n: int, pos: str) -> DataFrame:
    """The first ``n`` rows per ``by`` group in SQL ``order``, numbered 1..n in ``pos``.

    Without groups this is a distributed top-k (no global window over all rows);
    with groups, ``row_number() <= n`` becomes a group limit applied before the
    shuffle.
    """
    if not by:
        limited = df.orderBy(*_sort_cols(order)).limit(n)
        return limited.withColumn(pos, E(f"row_number() OVER (ORDER BY {order})"))
    return df.withColumn(pos, E(f"row_number() {over(by, order)}")).where(E(f"{pos} <= {n}"))


def _sort_cols(order: str) -> list[Column]:
    """``"a DESC, b ASC"`` as sort columns."""
    cols = []
    for part in order.split(","):
        name, *direction = part.split()
        desc = bool(direction) and direction[0].upper() == "DESC"
        cols.append(F.col(name).desc() if desc else F.col(name).asc())
    return cols


def _select(df: DataFrame, by: Keys, exprs: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(b) for b in by], *[E(x) for x in exprs])


# --------------------------------------------------------------------- KPIs


def kpis(fact: DataFrame, by: Keys = ()) -> DataFrame:
    """One row (per group) of period, volume, revenue, cost, margin and returns."""
    agg = fact.groupBy(*by).agg(*[E(x) for x in (
        "min(order_date) AS period_start",
        "max(order_date) AS period_end",
        "count(DISTINCT order_year_month) AS months",
        "count(1) AS orders",
        "count(DISTINCT customer_id) AS customers",
        "count(DISTINCT product_id) AS products",
        "count(DISTINCT category) AS categories",
        "sum(quantity) AS units_sold",
        f"{sum_cents('gross_revenue')} AS _gross",
        f"{sum_cents('net_revenue')} AS _net",
        f"{sum_cents('cogs')} AS _cogs",
        f"{sum_cents('net_profit')} AS _profit",
        "sum(return_flag) AS returned_orders",
        f"{sum_cents('revenue_lost_to_returns')} AS _refunded",
        f"{FLAGGED_COGS} AS _writeoff",
        "avg(discount_pct) AS avg_discount_pct",
    )])
    return _select(agg, by, [
        "period_start", "period_end",
        "CAST(months AS BIGINT) AS months", "CAST(orders AS BIGINT) AS orders",
        "CAST(customers AS BIGINT) AS customers", "CAST(products AS BIGINT) AS products",
        "CAST(categories AS BIGINT) AS categories",
        "CAST(coalesce(units_sold, 0) AS BIGINT) AS units_sold",
        f"{dollars_sql('_gross')} AS gross_revenue",
        f"{dollars_sql('_net')} AS net_revenue",
        f"{dollars_sql('_cogs')} AS cogs",
        f"{dollars_sql('_profit')} AS net_profit",
        f"{ratio_sql('_profit', '_net', 100.0)} AS margin_pct",
        f"{ratio_sql(dollars_sql('_net'), 'orders')} AS aov",
        "CAST(coalesce(returned_orders, 0) AS BIGINT) AS returned_orders",
        f"{ratio_sql('returned_orders', 'orders', 100.0)} AS return_rate_pct",
        f"{dollars_sql('_refunded')} AS refunded_revenue",
        f"{dollars_sql('_writeoff')} AS writeoff_cogs",
        f"{dollars_sql('_refunded + _writeoff')} AS returns_cost",
        f"{ratio_sql('_refunded + _writeoff', '_net', 100.0)} AS returns_cost_pct_of_net",
        "avg_discount_pct",
    ])


def company_figures(fact: DataFrame, by: Keys = (), peak_months: Sequence[int] = (11, 12)) -> DataFrame:
    """The period-wide figures the insight detectors compare against, in one
    aggregation: orders, returned orders and rate, net revenue, distinct
    customers, orders per half-year, the latest order date, and profit, revenue
    and discount of the peak months against the rest."""
    peak = f"month IN ({', '.join(str(int(m)) for m in peak_months)})"
    agg = fact.groupBy(*by).agg(*[E(x) for x in (
        "count(1) AS orders",
        "count(DISTINCT customer_id) AS customers",
        f"{sum_cents('net_revenue')} AS _net",
        "CAST(coalesce(sum(return_flag), 0) AS BIGINT) AS returned_orders",
        "CAST(coalesce(sum(CASE WHEN month <= 6 THEN 1 ELSE 0 END), 0) AS BIGINT) AS company_orders_h1",
        "CAST(coalesce(sum(CASE WHEN month > 6 THEN 1 ELSE 0 END), 0) AS BIGINT) AS company_orders_h2",
        "CAST(coalesce(sum(CASE WHEN month > 6 AND return_flag = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) "
        "AS _company_h2_ret",
        "max(order_date) AS _latest",
        f"coalesce(sum(CASE WHEN {peak} THEN 1 ELSE 0 END), 0) AS _peak_rows",
        f"coalesce(sum(CASE WHEN NOT ({peak}) THEN 1 ELSE 0 END), 0) AS _rest_rows",
        f"sum(CASE WHEN {peak} THEN {X.cents_sql('net_profit')} ELSE 0 END) AS _pp",
        f"sum(CASE WHEN {peak} THEN {X.cents_sql('net_revenue')} ELSE 0 END) AS _pn",
        f"sum(CASE WHEN NOT ({peak}) THEN {X.cents_sql('net_profit')} ELSE 0 END) AS _rp",
        f"sum(CASE WHEN NOT ({peak}) THEN {X.cents_sql('net_revenue')} ELSE 0 END) AS _rn",
        f"avg(CASE WHEN {peak} THEN discount_pct END) AS avg_discount_peak_pct",
        f"avg(CASE WHEN NOT ({peak}) THEN discount_pct END) AS avg_discount_rest_pct",
    )])
    return _select(agg, by, [
        "CAST(orders AS BIGINT) AS orders", "CAST(customers AS BIGINT) AS customers",
        f"{dollars_sql('_net')} AS net_revenue", "returned_orders",
        f"{ratio_sql('returned_orders', 'orders', 100.0)} AS return_rate_pct",
        "company_orders_h1", "company_orders_h2", "_company_h2_ret", "_latest",
        "_peak_rows", "_rest_rows", "_pp", "_pn", "_rp", "_rn",
        "avg_discount_peak_pct", "avg_discount_rest_pct",
    ])


# ------------------------------------------------------------ monthly trend


def month_label_sql(ym: str) -> str:
    """'2024-01' as 'Jan 24'."""
    return f"date_format(to_date({ym}, 'yyyy-MM'), 'MMM yy')"


def monthly_trend(fact: DataFrame, by: Keys = ()) -> DataFrame:
    """One row per observed month, ascending, with the change from the previous
    observed month (missing months are not filled in)."""
    m = fact.groupBy(*by, "order_year_month").agg(*[E(x) for x in (
        "count(1) AS orders",
        f"{sum_cents('gross_revenue')} AS _gross",
        f"{sum_cents('net_revenue')} AS _net",
        f"{sum_cents('net_profit')} AS _profit",
        "CAST(sum(return_flag) AS BIGINT) AS returned_orders",
        "avg(discount_pct) AS avg_discount_pct",
    )])
    w = over(by, "order_year_month")
    m = _select(m, by, ["order_year_month", "orders", "_gross", "_net", "_profit",
                        "returned_orders", "avg_discount_pct",
                        f"lag(_net) {w} AS _prev_net", f"lag(orders) {w} AS prev_orders"])
    return _select(m, by, [
        "order_year_month",
        "CAST(orders AS BIGINT) AS orders",
        f"{dollars_sql('_gross')} AS gross_revenue",
        f"{dollars_sql('_net')} AS net_revenue",
        f"{dollars_sql('_profit')} AS net_profit",
        "returned_orders",
        "avg_discount_pct",
        f"{dollars_sql('_prev_net')} AS prev_net_revenue",
        "CAST(prev_orders AS BIGINT) AS prev_orders",
        f"{ratio_sql('_net - _prev_net', '_prev_net', 100.0)} AS mom_net_pct",
        f"{ratio_sql('returned_orders', 'orders', 100.0)} AS return_rate_pct",
        f"{month_label_sql('order_year_month')} AS month_label",
    ]).orderBy(*by, "order_year_month")


def seasonal_drops(monthly: DataFrame, cfg: AnalysisConfig | None = None, by: Keys = ()) -> DataFrame:
    """Months whose net revenue fell by at least the threshold against the previous
    observed month, largest shortfall first (``position``).  The test runs on
    exact cent sums, so a fall of exactly the threshold counts."""
    cfg = cfg or AnalysisConfig()
    drops = monthly.where(E(f"mom_net_pct IS NOT NULL AND mom_net_pct <= {cfg.mom_threshold_pct!r}"))
    shortfall = f"({X.cents_sql('prev_net_revenue')} - {X.cents_sql('net_revenue')})"
    return _select(drops, by, [
        "order_year_month", "month_label", "mom_net_pct AS mom_pct",
        "prev_net_revenue", "net_revenue", "prev_orders", "orders",
        f"{dollars_sql(shortfall)} AS shortfall",
        f"CAST(row_number() {over(by, f'{shortfall} DESC, order_year_month ASC')} AS INT) AS position",
    ]).orderBy(*by, "position")


# --------------------------------------------------------------- categories


def top_return_reason(fact: DataFrame, by: Keys = ()) -> DataFrame:
    """Per category, the most frequent reason among returned rows (ties to the
    smallest text; '' when none)."""
    return sums_with_top_reason(fact.where(E("category IS NOT NULL")), [*by, "category"],
                                ["CAST(sum(return_flag) AS BIGINT) AS returned_orders"])


def sums_with_top_reason(orders: DataFrame, keys: Keys, measures: Sequence[str]) -> DataFrame:
    """Per ``keys`` the ``measures``, which must be sums or counts, and ``top_return_reason``.

    Orders are first added up per reason.  Aggregating them to a mode at once would make
    Spark sort every order as soon as there are more than a few groups.
    """
    names = [m.rsplit(" AS ", 1)[1] for m in measures]
    per_reason = orders.groupBy(*keys, E("CASE WHEN return_flag = 1 THEN return_reason END").alias("_reason")) \
        .agg(*[E(m) for m in measures], E("count(1) AS _reason_orders"))
    top = "min_by(_reason, struct(-_reason_orders, _reason)) FILTER (WHERE _reason IS NOT NULL)"
    return per_reason.groupBy(*keys).agg(*[E(f"sum({n}) AS {n}") for n in names],
                                         E(f"coalesce({top}, '') AS top_return_reason"))


RETURN_MEASURES = (
    "count(1) AS orders",
    f"{SUM_CENTS.format(c='net_revenue')} AS _net",
    f"{SUM_CENTS.format(c='net_profit')} AS _profit",
    f"{SUM_CENTS.format(c='revenue_lost_to_returns')} AS _refunded",
    f"{FLAGGED_COGS} AS _writeoff",
    "CAST(sum(return_flag) AS BIGINT) AS returned_orders",
)


def category_performance(fact: DataFrame, cfg: AnalysisConfig | None = None, by: Keys = ()) -> DataFrame:
    """Per category: revenue, profit, returns, discount and return cost, with the
    share of all categories' net revenue; ``low_volume`` flags small ones."""
    cfg = cfg or AnalysisConfig()
    agg = sums_with_top_reason(
        fact.where(E("category IS NOT NULL")), [*by, "category"],
        [*RETURN_MEASURES, "sum(discount_pct) AS _discounts", "count(discount_pct) AS _discounted"])
    return _select(agg, by, [
        "category",
        "CAST(orders AS BIGINT) AS orders",
        f"{dollars_sql('_net')} AS net_revenue",
        f"{dollars_sql('_profit')} AS net_profit",
        f"{dollars_sql('_refunded')} AS refunded",
        f"{dollars_sql('_writeoff')} AS writeoff",
        "returned_orders",
        f"{ratio_sql('_discounts', '_discounted')} AS avg_discount_pct",
        "top_return_reason",
        f"{dollars_sql('_refunded + _writeoff')} AS returns_cost",
        f"{ratio_sql('_net', f'sum(_net) {over(by)}', 100.0)} AS net_revenue_share_pct",
        f"{ratio_sql('_profit', '_net', 100.0)} AS margin_pct",
        f"{ratio_sql('returned_orders', 'orders', 100.0)} AS return_rate_pct",
        f"orders < {int(cfg.min_category_volume)} AS low_volume",
    ]).orderBy(*by, F.col("net_revenue").desc(), F.col("category").asc())


# ------------------------------------------------------------------ regions


HALF_MEASURES = (
    f"sum(CASE WHEN month <= 6 THEN {X.cents_sql('net_revenue')} ELSE 0 END) AS _h1",
    f"sum(CASE WHEN month > 6 THEN {X.cents_sql('net_revenue')} ELSE 0 END) AS _h2",
    "CAST(coalesce(sum(CASE WHEN month <= 6 THEN 1 ELSE 0 END), 0) AS BIGINT) AS _h1_rows",
    "CAST(coalesce(sum(CASE WHEN month > 6 THEN 1 ELSE 0 END), 0) AS BIGINT) AS _h2_rows",
)


def half_shares_sql(by: Keys) -> list[str]:
    """Half-year shares of per-region rows: NULL when the region has no rows in a
    half, and for everyone when a half has no rows at all."""
    w = over(by)
    both = f"(sum(_h1_rows) {w} > 0 AND sum(_h2_rows) {w} > 0)"
    return [
        f"CASE WHEN {both} AND _h1_rows > 0 THEN {ratio_sql('_h1', f'sum(_h1) {w}', 100.0)} END "
        "AS share_h1_pct",
        f"CASE WHEN {both} AND _h2_rows > 0 THEN {ratio_sql('_h2', f'sum(_h2) {w}', 100.0)} END "
        "AS share_h2_pct",
        f"sum(_h2) {w} AS _tot_h2",
        f"{both} AS _both",
    ]


def regional_performance(fact: DataFrame, by: Keys = ()) -> DataFrame:
    """Per region: orders, customers, revenue and returns, and its share of revenue
    in the first (months 1-6) and second half-year, pooled over years."""
    agg = (
        fact.where(E("customer_region IS NOT NULL"))
        .groupBy(*by, "customer_region")
        .agg(*[E(x) for x in (
            "count(1) AS orders",
            "count(DISTINCT customer_id) AS customers",
            f"{sum_cents('net_revenue')} AS _net",
            "CAST(sum(return_flag) AS BIGINT) AS returned_orders",
            *HALF_MEASURES,
        )])
    )
    agg = _select(agg, by, ["customer_region", "orders", "customers", "_net", "returned_orders",
                            *half_shares_sql(by)])
    return _select(agg, by, [
        "customer_region",
        "CAST(orders AS BIGINT) AS orders",
        "CAST(customers AS BIGINT) AS customers",
        f"{dollars_sql('_net')} AS net_revenue",
        "returned_orders",
        f"{ratio_sql('_net', f'sum(_net) {over(by)}', 100.0)} AS net_revenue_share_pct",
        f"{ratio_sql('returned_orders', 'orders', 100.0)} AS return_rate_pct",
        "share_h1_pct", "share_h2_pct",
        "share_h2_pct - share_h1_pct AS share_change_pp",
    ]).orderBy(*by, F.col("net_revenue").desc(), F.col("customer_region").asc())


def regional_share_shift(regions: DataFrame, cfg: AnalysisConfig | None = None,
                         by: Keys = ()) -> DataFrame:
    """Regions with both half-year shares, worst change first; ``alert`` marks a
    drop of at least the configured number of points."""
    cfg = cfg or AnalysisConfig()
    return _select(
        regions.where(E("share_h1_pct IS NOT NULL AND share_h2_pct IS NOT NULL")), by, [
            "customer_region", "share_h1_pct", "share_h2_pct", "share_change_pp",
            f"share_change_pp <= {-cfg.region_drop_min_pp!r} AS alert",
            f"CAST(row_number() {over(by, 'share_change_pp ASC, customer_region ASC')} AS INT) "
            "AS position",
        ]).orderBy(*by, "position")


# ------------------------------------------------------------------ products


def product_returns(fact: DataFrame, by: Keys = ()) -> DataFrame:
    """Per (product id, name, category): orders, units, revenue and return cost."""
    agg = sums_with_top_reason(
        fact.where(E("product_name IS NOT NULL AND category IS NOT NULL")),
        [*by, "product_id", "product_name", "category"], [*RETURN_MEASURES, "sum(quantity) AS units"])
    return _select(agg, by, [
        "product_id", "product_name", "category",
        "CAST(orders AS BIGINT) AS orders",
        "CAST(units AS BIGINT) AS units",
        f"{dollars_sql('_net')} AS net_revenue",
        f"{dollars_sql('_refunded')} AS refunded",
        f"{dollars_sql('_writeoff')} AS writeoff",
        "returned_orders",
        "top_return_reason",
        f"{dollars_sql('_refunded + _writeoff')} AS returns_cost",
        "_refunded + _writeoff AS _cost_cents",
        f"{ratio_sql('returned_orders', 'orders', 100.0)} AS return_rate_pct",
    ])


def top_return_drivers(fact: DataFrame, cfg: AnalysisConfig | None = None, by: Keys = ()) -> DataFrame:
    """The products losing most to returns among those with enough orders and a
    return rate at or above the threshold, largest return cost first."""
    cfg = cfg or AnalysisConfig()
    eligible = product_returns(fact, by).where(E(
        f"orders >= {int(cfg.min_sku_volume)} AND return_rate_pct >= {cfg.threshold_pct!r}"
    ))
    order = "_cost_cents DESC, product_id ASC, product_name ASC, category ASC"
    top = top_n(eligible, by, order, cfg.top_n_return_drivers, "position")
    return top.withColumn("position", E("CAST(position AS INT)")).drop("_cost_cents") \
        .orderBy(*by, "position")


def return_pareto(fact: DataFrame, cfg: AnalysisConfig | None = None, by: Keys = (),
                  drivers: DataFrame | None = None) -> DataFrame:
    """The products with the largest return cost (no eligibility filter), with
    their share and running share of all return cost, the watch-list flag and the
    first rank reaching 80%.  No rows when total return cost is not positive."""
    cfg = cfg or AnalysisConfig()
    per_product = fact.groupBy(*by, "product_id").agg(*[E(x) for x in (
        "count(1) AS orders",
        f"{sum_cents('revenue_lost_to_returns')} AS _refunded",
        f"{FLAGGED_COGS} AS _writeoff",
    )]).withColumn("_cost", E("_refunded + _writeoff"))
    total = per_product.groupBy(*by).agg(E("sum(_cost) AS _total"))
    top = top_n(per_product, by, "_cost DESC, product_id ASC", cfg.pareto_top_n, "pareto_rank")
    top = join_by(top, total, by).where(E("_total > 0"))
    top = _select(top, by, ["pareto_rank", "product_id", "orders", "_refunded", "_writeoff",
                            "_cost", f"{ratio_sql('_cost', '_total', 100.0)} AS share_pct"])
    run = over(by, "pareto_rank", "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")
    top = top.withColumn("cum_share_pct", E(f"sum(share_pct) {run}"))
    top = top.withColumn(
        "_first80", E(f"min(CASE WHEN cum_share_pct >= 80.0 THEN pareto_rank END) {over(by)}"))
    if drivers is None:
        drivers = top_return_drivers(fact, cfg, by)
    watch = drivers.select(*by, "product_id").distinct().withColumn("_watch", F.lit(True))
    top = top.join(watch, on=[*by, "product_id"], how="left")
    return _select(top, by, [
        "CAST(pareto_rank AS INT) AS pareto_rank",
        "product_id",
        "CAST(orders AS BIGINT) AS orders",
        f"{dollars_sql('_refunded')} AS refunded",
        f"{dollars_sql('_writeoff')} AS writeoff",
        f"{dollars_sql('_cost')} AS returns_cost",
        "share_pct", "cum_share_pct",
        "coalesce(_watch, false) AS on_watchlist",
        "coalesce(pareto_rank = _first80, false) AS is_80_line",
    ]).orderBy(*by, "pareto_rank")


# ----------------------------------------------------------------- segments


def segment_summary(fact: DataFrame, by: Keys = ()) -> DataFrame:
    """Per customer segment: customers, orders, net revenue and revenue share."""
    agg = fact.groupBy(*by, "customer_segment").agg(*[E(x) for x in (
        "count(DISTINCT customer_id) AS customers",
        "count(1) AS orders",
        f"{sum_cents('net_revenue')} AS _net",
    )])
    return _select(agg, by, [
        "customer_segment",
        "CAST(customers AS BIGINT) AS customers", "CAST(orders AS BIGINT) AS orders",
        f"{dollars_sql('_net')} AS net_revenue",
        f"{ratio_sql('_net', f'sum(_net) {over(by)}', 100.0)} AS net_revenue_share_pct",
    ]).orderBy(*by, F.col("net_revenue").desc(), F.col("customer_segment").asc())


# ------------------------------------------------------------- report views


def kpi_deltas(monthly: DataFrame, by: Keys = ()) -> DataFrame:
    """Last observed month minus the one before on the headline figures."""
    m = _select(monthly, by, [
        "order_year_month", "orders",
        f"{X.cents_sql('net_revenue')} AS _net",
        f"{X.cents_sql('net_profit')} AS _profit",
        f"{X.cents_sql('gross_revenue')} AS _gross",
        "return_rate_pct",
        f"row_number() {over(by, 'order_year_month DESC')} AS _rk",
    ]).where(E("_rk <= 2"))
    m = m.select("*", E(f"{ratio_sql('_profit', '_net', 100.0)} AS _margin"),
                 E(f"{ratio_sql(dollars_sql('_net'), 'orders')} AS _aov"))
    last = m.where(E("_rk = 1"))
    prev = m.where(E("_rk = 2")).select(*by, *[F.col(c).alias(f"p{c}") for c in (
        "order_year_month", "orders", "_net", "_profit", "_gross", "_margin", "_aov",
        "return_rate_pct")])
    j = join_by(last, prev, by, how="left")
    return _select(j, by, [
        "order_year_month AS last_month",
        "porder_year_month AS prev_month",
        f"{dollars_sql('_net - p_net')} AS d_net_revenue",
        f"{dollars_sql('_profit - p_profit')} AS d_net_profit",
        "_margin - p_margin AS d_margin_pp",
        "return_rate_pct - preturn_rate_pct AS d_return_rate_pp",
        f"{dollars_sql('(_gross - _net) - (p_gross - p_net)')} AS d_lost_revenue",
        "_aov - p_aov AS d_aov",
        "CAST(orders - porders AS BIGINT) AS d_orders",
    ])


def revenue_trend_overlay(monthly: DataFrame, drops: DataFrame, by: Keys = ()) -> DataFrame:
    """Per month: net revenue, revenue lost to returns, return rate, and whether
    (and by how much) the month was flagged as a seasonal drop."""
    d = drops.select(*by, "order_year_month", F.col("mom_pct").alias("drop_mom_pct"),
                     F.lit(True).alias("_drop"))
    j = monthly.join(d, on=[*by, "order_year_month"], how="left")
    lost = f"greatest({X.cents_sql('gross_revenue')} - {X.cents_sql('net_revenue')}, 0)"
    return _select(j, by, [
        "order_year_month", "net_revenue",
        f"{dollars_sql(lost)} AS lost_revenue",
        "return_rate_pct",
        "coalesce(_drop, false) AS is_drop",
        "drop_mom_pct",
    ]).orderBy(*by, "order_year_month")


def category_quadrant(categories: DataFrame, kpi: DataFrame, cfg: AnalysisConfig | None = None,
                      by: Keys = ()) -> DataFrame:
    """Each category against the return threshold and the company margin."""
    cfg = cfg or AnalysisConfig()
    t = repr(cfg.threshold_pct)
    k = kpi.select(*by, F.col("margin_pct").alias("company_margin_pct"))
    j = join_by(categories, k, by)
    return _select(j, by, [
        "category", "return_rate_pct", "margin_pct", "company_margin_pct",
        f"CASE WHEN return_rate_pct >= {t} AND margin_pct < company_margin_pct THEN 'margin_bleed' "
        f"WHEN return_rate_pct < {t} AND margin_pct >= company_margin_pct THEN 'healthy' "
        "ELSE 'mixed' END AS quadrant",
        f"return_rate_pct >= {t} AS high_return",
    ]).orderBy(*by, "category")


def dataset_profile(fact: DataFrame, by: Keys = ()) -> DataFrame:
    """Rows, date span, sorted distinct regions and categories, distinct customers
    and products, gross revenue and return rate."""
    agg = fact.groupBy(*by).agg(*[E(x) for x in (
        "count(1) AS rows",
        "min(order_date) AS first_date",
        "max(order_date) AS last_date",
        "sort_array(collect_set(customer_region)) AS regions",
        "sort_array(collect_set(category)) AS categories",
        "count(DISTINCT customer_id) AS customers",
        "count(DISTINCT product_id) AS products",
        f"{sum_cents('gross_revenue')} AS _gross",
        "sum(CASE WHEN returned THEN 1 ELSE 0 END) AS _ret",
    )])
    return _select(agg, by, [
        "CAST(rows AS BIGINT) AS rows", "first_date", "last_date", "regions", "categories",
        "CAST(customers AS BIGINT) AS customers", "CAST(products AS BIGINT) AS products",
        f"{dollars_sql('_gross')} AS gross_revenue",
        f"{ratio_sql('_ret', 'rows', 100.0)} AS return_rate_pct",
    ])
