"""Data checks against plain Python versions, on made-up orders."""

import datetime as dt
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

import helpers
from orderlens.operators.monitoring import month_completeness, region_reassignment, return_rate_drift


def day(text):
    return dt.date.fromisoformat(text)


def test_drift_compares_each_month_with_all_earlier_ones(spark):
    rng = random.Random(4)
    shares = {"A": [0.1, 0.1, 0.6, 0.1], "B": [0.0, 0.0], "C": [1.0, 1.0, 1.0], "D": [0.5], "E": [0.7, 0.7, 0.05], "a": [0.0, 1.0]}
    sizes = {"a": 5}
    rows, counts = [], defaultdict(lambda: [0, 0])
    for product, months in shares.items():
        for i, share in enumerate(months):
            for _ in range(sizes.get(product, 40)):
                returned = rng.random() < share
                rows.append({"product_id": product, "order_date": dt.date(2024, 2 * i + 1, 5), "returned": returned})
                counts[product, f"2024-{2 * i + 1:02d}"][0] += 1
                counts[product, f"2024-{2 * i + 1:02d}"][1] += returned
    want = {}
    for (product, month), (n1, k1) in counts.items():
        earlier = [c for (p, m), c in counts.items() if p == product and m < month]
        if not earlier:
            continue
        n0, k0 = (sum(c[i] for c in earlier) for i in (0, 1))
        p = (k0 + k1) / (n0 + n1)
        z = None if p in (0, 1) else (k1 / n1 - k0 / n0) / math.sqrt(p * (1 - p) * (1 / n1 + 1 / n0))
        drift = None if z is None or abs(z) < 3 or min(n0, n1) < 20 else "up" if z > 0 else "down"
        want[product, month] = (n1, k1, n0, k0, None if z is None else round(z, 4), drift)
    got = {(r.product_id, r.order_year_month): (r.orders, r.returned_orders, r.prior_orders, r.prior_returned_orders, r.z, r.drift)
           for r in return_rate_drift(helpers.fact_rows(spark, rows)).collect()}
    assert got == want
    assert {drift for *_, drift in got.values()} == {"up", "down", None}
    assert got["B", "2024-03"][4] is None and got["C", "2024-03"][4] is None


def test_months_fill_up_as_files_land(spark):
    def row(order_day, landed, price):
        return {"order_date": day(order_day), "ingested_at": dt.datetime.fromisoformat(landed), "unit_price": price}

    fact = helpers.fact_rows(spark, [
        row("2024-01-30", "2024-01-31T23:59:59+00:00", 10.0), row("2024-01-31", "2024-02-01T00:00:00+00:00", 20.0),
        row("2024-01-02", "2024-04-01T05:00:00+00:00", 30.0), row("2024-01-02", "2024-04-09T05:00:00+00:00", 0.5),
        row("2024-02-02", "2024-02-03T05:00:00+00:00", 5.0)])
    assert [tuple(r) for r in month_completeness(fact).collect()] == [
        ("2024-01", "2024-01", 1, 10.0, 1, 10.0, 25.0), ("2024-01", "2024-02", 1, 20.0, 2, 30.0, 50.0),
        ("2024-01", "2024-04", 2, 30.5, 4, 60.5, 100.0), ("2024-02", "2024-02", 1, 5.0, 1, 5.0, 100.0)]


def test_a_move_is_told_from_an_error(spark):
    orders = [
        # Moved from Lakes to Hills, with one slip of the pen in between.
        ("mover", "Lakes", "2024-01-01"), ("mover", "Lakes", "2024-02-01"), ("mover", "lakes", "2024-02-02"), ("mover", "Hills", "2024-02-01"),
        ("mover", "Hills", "2024-05-01"),
        # Went back home, so Hills was an error; Coast is nobody's home.
        ("back", "Hills", "2024-01-01"), ("back", "Lakes", "2024-01-02"), ("back", "Coast", "2024-03-01"),
        ("home", "Lakes", "2024-01-01"), ("away", "Hills", "2024-01-01"), ("away", None, "2024-01-01"),
        ("unplaced", "Hills", "2024-01-01"), ("stranger", "Hills", "2024-01-01"),
    ]
    customers = spark.createDataFrame([("mover", "Lakes"), ("back", "Lakes"), ("home", "Lakes"), ("away", "Lakes"), ("unplaced", None), ("x", "Hills")],
                                      "customer_id string, home_region string")
    typed = helpers.typed_orders(spark, [{"customer_id": c, "customer_region": r, "order_date": day(d)} for c, r, d in orders])
    rows = region_reassignment(typed, customers).collect()
    assert {(r.customer_id, r.customer_region): (r.orders, r.kind) for r in rows} == {
        ("mover", "Lakes"): (2, "home"), ("mover", "lakes"): (1, "error"), ("mover", "Hills"): (2, "move"),
        ("back", "Lakes"): (1, "home"), ("back", "Hills"): (1, "error"), ("back", "Coast"): (1, "error"), ("away", "Hills"): (1, "move")}
    assert len(rows) == 7
    assert region_reassignment(typed.where(F.lit(False)), customers).count() == 0


def test_heavy_customer_is_a_few_rows_after_the_first_aggregation(spark):
    typed = helpers.typed_orders(spark, [{"customer_region": "Hills" if i % 2 else "Lakes"} for i in range(1000)])
    customers = spark.createDataFrame([("C1", "Lakes")], "customer_id string, home_region string")
    plan = region_reassignment(typed, customers)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate [customer_id")
    assert sum(r.orders for r in region_reassignment(typed, customers).collect()) == 1000
