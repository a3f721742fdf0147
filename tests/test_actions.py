"""Deliveries, corrections, hotspots and follow-up lists against plain Python versions, on made-up orders."""

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction

import helpers
from orderlens.operators.actions import discount_cap_effect, win_back_targets
from orderlens.operators.deliveries import export_freshness, order_corrections
from orderlens.operators.hotspots import DIMENSIONS, return_hotspots, slice_kinds


def test_each_day_tells_what_arrived_and_how_current_it_is(spark):
    first, rng = dt.date(2024, 1, 1), random.Random(3)
    rows = []
    for day in range(45):
        for i in range(0 if day in (7, 40) else 2 if day == 35 else 6):
            ordered = None if i == 5 else first + dt.timedelta(days=day - rng.choice([0, 1, 3, -4]))
            landed = dt.datetime.combine(first + dt.timedelta(days=day), dt.time(23, 59), dt.timezone.utc)
            rows.append({"order_date": ordered, "ingested_at": landed, "export_file": f"{day}-{i % 2}"})
    got = export_freshness(helpers.typed_orders(spark, rows)).orderBy("day").collect()
    assert [r.day for r in got] == [first + dt.timedelta(days=i) for i in range(45)]
    counts = [sum(r["ingested_at"].date() == g.day for r in rows) for g in got]
    for i, r in enumerate(got):
        known = [o["order_date"] for o in rows if o["order_date"] and o["ingested_at"].date() <= r.day and o["order_date"] <= r.day]
        usual = sum(counts[i - 28:i]) / 28 if i >= 28 else None
        latest = max(known, default=None)
        assert (r.rows, r.files, r.latest_order_date, r.days_behind, r.expected_rows) == (
            counts[i], min(counts[i], 2), latest, latest and (r.day - latest).days, usual)
    assert {i: r.status for i, r in enumerate(got) if r.status != "ok"} == {7: "missing", 35: "low", 40: "missing"}
    assert export_freshness(helpers.typed_orders(spark, rows).where("false")).count() == 0


def test_only_the_first_and_last_copy_of_an_order_are_compared(spark):
    copies = [("same", {}), ("same", {"quantity": 9.0}), ("same", {}), ("once", {}),
              ("more", {"discount_pct": None}), ("more", {"quantity": 3.0, "discount_pct": 12.5, "category": "kitchen"}),
              ("back", {}), ("back", {"returned": True}), ("free", {"unit_price": None}), ("free", {})]
    typed = helpers.typed_orders(spark, [{"order_id": o, "export_file": f"f{i}", **more} for i, (o, more) in enumerate(copies)])
    assert {r.order_id: tuple(r)[1:] for r in order_corrections(typed.orderBy("line_no", ascending=False), ["line_no"]).collect()} == {
        "more": (["category", "quantity", "discount_pct"], "f4", "f5", 40.0, 105.0, 65.0),
        "back": (["returned"], "f6", "f7", 40.0, 0.0, -40.0), "free": (["unit_price"], "f8", "f9", None, 40.0, None)}


def test_hotspots_match_a_search_of_all_slices(spark):
    rng, rows = random.Random(1), []
    for _ in range(3000):
        product = rng.choice(["p1", "p2", "p3", "p4"])
        row = {"product_id": product, "category": None if product == "p4" else "A" if product < "p3" else "B", "customer_id": rng.choice("xyz"),
               "customer_region": rng.choice(["N", "S"]), "order_date": dt.date(2024, rng.choice([1, 2]), 3), "unit_price": rng.choice([10.0, 20.5])}
        bad = product == "p1" and row["customer_region"] == "N" or row["customer_id"] == "z" and row["order_date"].month == 2
        rows.append(row | {"returned": rng.random() < (0.5 if bad else 0.1), "segment": {"x": "New", "y": "New", "z": "Loyal"}[row["customer_id"]]})
    fact = helpers.fact_rows(spark, rows)
    orders, slices = fact.collect(), defaultdict(lambda: [0, 0, 0.0, 0.0])
    for o in orders:
        for kind in slice_kinds():
            if all(o[c] is not None for c in kind):
                total = slices[tuple(o[c] if c in kind else None for c in DIMENSIONS)]
                cost = o.gross_revenue + o.cogs
                for i, part in enumerate((1, o.return_flag, cost, cost * o.return_flag)):
                    total[i] += part
    want, everything = {}, slices[(None,) * 5]
    for key, (n, r, cost, returns_cost) in slices.items():
        free = [i for i in range(5) if key[i] is not None and not (i == 0 and key[1] is not None)]
        around = [slices[tuple(None if j == i else v for j, v in enumerate(key))] for i in free]
        shares = [Fraction(total[1], total[0]) for total in around]
        if free and n >= 50 and 100 * r >= 15 * n and all(
                0 < p < 1 and r > n * p and (r - n * p) ** 2 >= 9 * n * p * (1 - p) for p in shares):
            want[key] = (n, r, round(returns_cost, 2), round(returns_cost - everything[1] / everything[0] * cost, 2))
    got = {tuple(r)[:5]: (r.orders, r.returned_orders, round(r.returns_cost, 2), round(r.excess_cost, 2)) for r in return_hotspots(fact).collect()}
    assert got == want and ("A", "p1", "N", None, None) in got


def test_lapsed_customers_are_listed_with_their_worth(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    sale = lambda c, n, category, price, region, segment="At Risk": {
        "customer_id": c, "order_date": day(n), "category": category, "unit_price": price, "customer_region": region, "segment": segment}
    fact = helpers.fact_rows(spark, [
        sale("a", 5, "Toys", 300.0, "N"), sale("a", 9, "Books", 150.0, "S"), sale("a", 9, "Books", 150.0, "W"), sale("a", 1, None, 900.0, "E"),
        sale("b", 2, None, 500.0, "N"), sale("now", 200, "Toys", 1.0, "N", "New")])
    assert {tuple(r) for r in win_back_targets(fact).collect()} == {
        ("a", "W", day(9), 191, 1500.0, "Books", "personal"), ("b", "N", day(2), 198, 500.0, None, "email")}


def test_a_discount_cap_lifts_the_profit_of_holiday_orders(spark):
    sale = lambda month, discount, **more: {"order_date": dt.date(2024, month, 3), "discount_pct": discount, "unit_price": 100.0, "unit_cost": 50.0, **more}
    fact = helpers.fact_rows(spark, [sale(11, 40.0), sale(12, 22.0), sale(12, 10.0), sale(10, 90.0), sale(12, 50.0, returned=True, category="B"),
                                     sale(11, 60.0, category=None)])
    got = {(r.discount_cap_pct, r.category): tuple(r)[2:] for r in discount_cap_effect(fact).collect()}
    assert got[20, "Kitchen"] == (3, 2, 78.0, 100.0, 22.0, 2200 / 60)
    assert got[25, "Kitchen"] == (3, 1, 78.0, 93.0, 15.0, 60.0)
    assert got[20, "B"][:2] == (1, 1) and got[20, "B"][4:] == (0.0, None) and len(got) == 4
