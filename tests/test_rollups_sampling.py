"""Rollups, sampling and defect injection checked against brute force, exact
counts and stated error bounds."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from helpers import fact_rows, typed_orders
from orderlens.config import SegmentConfig
from orderlens.operators import cleaning as C
from orderlens.operators import features as Fe
from orderlens.operators import rollups as Ro
from orderlens.operators import sampling as Sa


def test_segment_snapshots_match_a_rebuild_at_each_month_end(spark):
    d = dt.date
    rows = [
        {"customer_id": "C1", "order_date": d(2024, 1, 10)}, {"customer_id": "C1", "order_date": d(2024, 1, 20)},
        {"customer_id": "C1", "order_date": d(2024, 3, 5)}, {"customer_id": "C2", "order_date": d(2024, 2, 29)},
        {"customer_id": "C3", "order_date": d(2024, 4, 30)}, {"customer_id": "C1", "order_date": d(2024, 4, 2)},
    ]
    fact = fact_rows(spark, rows)
    snaps = {(r["customer_id"], r["as_of"]): r for r in Ro.segment_snapshots(fact).collect()}
    for end in (d(2024, 1, 31), d(2024, 2, 29), d(2024, 3, 31), d(2024, 4, 30)):
        upto = fact.where(F.col("order_date") <= F.lit(end))
        rfm = upto.groupBy("customer_id").agg(F.min("order_date").alias("f"), F.max("order_date").alias("l"),
                                              F.count(F.lit(1)).alias("n")).collect()
        for r in rfm:
            s = snaps[(r["customer_id"], end)]
            assert s["n_orders"] == r["n"]
            assert s["recency_days"] == (end - r["l"]).days
            assert s["tenure_days"] == (end - r["f"]).days
    assert len(snaps) == 4 + 3 + 1
    assert snaps[("C2", d(2024, 2, 29))]["customer_segment"] == "New"


def test_approx_distinct_customers_within_bound(spark):
    rows = [{"customer_id": f"C{i % 700}", "order_date": dt.date(2024, 1 + i % 3, 1)} for i in range(3000)]
    fact = fact_rows(spark, rows)
    exact = {r[0]: r[1] for r in fact.groupBy("order_year_month")
             .agg(F.count_distinct("customer_id")).collect()}
    for r in Ro.approx_distinct_customers_monthly(fact).collect():
        assert abs(r["customers_estimate"] - exact[r["order_year_month"]]) <= 0.05 * exact[r["order_year_month"]]


def test_weighted_sample_is_proportional_and_stable(spark):
    items = spark.createDataFrame(
        [(f"P{i}", float(w)) for i, w in enumerate([0, 1, 2, 3, 4, 10, 0.5, 0, 30])],
        "product_id string, popularity double")
    n = 20000
    draws = Sa.weighted_sample(items, n, 7, "product_id", "popularity")
    counts = {r[0]: r[1] for r in draws.groupBy("product_id").count().collect()}
    assert draws.count() == n and draws.select("draw_no").distinct().count() == n
    total = 50.5
    for pid, w in zip([f"P{i}" for i in range(9)], [0, 1, 2, 3, 4, 10, 0.5, 0, 30]):
        p = w / total
        c = counts.get(pid, 0)
        assert abs(c - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1
    again = Sa.weighted_sample(items.repartition(5), n, 7, "product_id", "popularity")
    assert draws.exceptAll(again).count() == 0
    zero = spark.createDataFrame([("A", 0.0)], "product_id string, popularity double")
    with pytest.raises(ValueError):
        Sa.weighted_sample(zero, 10, 7, "product_id", "popularity")


def test_allocate_quota_sums_exactly(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 1.0), ("c", 1.0), ("d", 0.0)],
                               "category string, popularity double")
    q = {r["category"]: r["quota"] for r in Sa.allocate_quota(df, "category", "popularity", 10).collect()}
    assert sum(q.values()) == 10 and q["d"] == 0
    # 10 * (3, 1, 1) / 5 = 6, 2, 2 exactly.
    assert q == {"a": 6, "b": 2, "c": 2, "d": 0}
    q7 = {r["category"]: r["quota"] for r in Sa.allocate_quota(df, "category", "popularity", 7).collect()}
    # 4.2, 1.4, 1.4: floors 4, 1, 1; the one left goes to the larger remainder, ties by name.
    assert q7 == {"a": 4, "b": 2, "c": 1, "d": 0}


def test_inject_defects_counts(spark):
    rows = [{"order_id": f"O{i:04d}", "customer_id": f"C{i % 37}"} for i in range(1000)]
    clean = C.clean_orders(typed_orders(spark, rows)).orders
    text = Sa.orders_as_text(clean)
    out = Sa.inject_defects(text, 0.10, 42)
    kinds = {r[0]: r[1] for r in out.groupBy("defect").count().collect()}
    assert out.count() == 1010
    assert kinds == {None: 910, "null_price": 30, "null_region": 25, "negative_quantity": 15,
                     "out_of_range_price": 10, "malformed_date": 10, "duplicate_row": 10}
    prices = {r[0] for r in out.where(F.col("defect") == "out_of_range_price").select("unit_price").collect()}
    assert prices == {"0.0", "999999.99"}
    again = Sa.inject_defects(text.repartition(3), 0.10, 42)
    assert out.exceptAll(again).count() == 0


def test_sales_cube_levels_add_up(spark):
    rows = [{"customer_region": r, "category": c, "order_date": dt.date(2024, m, 3)}
            for r in ("N", "S") for c in ("A", "B", None) for m in (1, 2)]
    cube = Ro.sales_cube(fact_rows(spark, rows))
    by_level = {r[0]: (r[1], r[2]) for r in cube.groupBy("grouping_level")
                .agg(F.sum("orders"), F.sum("net_revenue")).collect()}
    assert len({v for v in by_level.values()}) == 1
    assert by_level["total"][0] == 12


def test_segment_parameters_are_validated():
    with pytest.raises(ValueError):
        SegmentConfig(champion_min_orders=-1)


def test_money_features_of_odd_rows_stay_null(spark):
    df = typed_orders(spark, [{"unit_price": None}, {"quantity": 0.0}])
    rows = Fe.money_features(df).orderBy("line_no").collect()
    assert rows[0]["gross_revenue"] is None and rows[1]["margin_pct"] is None


def test_an_imputed_price_does_not_move_the_drift(spark):
    fact = spark.createDataFrame(
        [("A", "2024-03", 11.0, False), ("A", "2024-03", 13.0, False), ("A", "2024-03", 900.0, True)],
        "product_id string, order_year_month string, unit_price double, unit_price_imputed boolean")
    catalog = spark.createDataFrame([("A", 10.0)], "product_id string, list_price double")
    row = Ro.realised_price_drift(fact, catalog).first()
    assert (row.orders, row.orders_imputed, row.avg_unit_price, row.price_drift_pct) == (3, 1, 12.0, 20.0)
