"""The revenue ledger, the causes of a change and catalogue repairs, on orders worked out by hand."""

import datetime as dt
import random
from collections import defaultdict

import pytest

import helpers
from orderlens.config import CleaningConfig
from orderlens.errors import DataQualityError
from orderlens.operators import cleaning as C
from orderlens.operators import features as Fe
from orderlens.operators.catalog_repair import repaired_orders
from orderlens.operators.reconciliation import (
    check_ledger, explain_revenue_change, revenue_ledger, with_delivered_values)


def ledger_of(typed):
    repaired = C.repair_steps(with_delivered_values(C.dedupe(C.valid_rows(typed), CleaningConfig())), CleaningConfig())
    return revenue_ledger(typed, repaired), Fe.money_features(C.live_orders(repaired))


def test_every_rule_changes_the_value_by_what_it_did(spark):
    typed = helpers.typed_orders(spark, [
        {"order_id": "A"},                                              # 40
        {"order_id": "A", "quantity": 5.0},                             # 200, a repeat
        {"order_id": "B", "unit_cost": None},                           # 40, unrecoverable
        {"order_id": "C", "order_date": None, "quantity": 2.0},         # 80, no date
        {"order_id": "D", "quantity": -2.5},                            # -100, then 2 x 40
        {"order_id": "E", "unit_price": 200000.0},                      # 200000, then nothing, then the median
        {"order_id": "F", "unit_price": None, "discount_pct": 50.0},    # nothing, then half the median
        {"order_id": "G", "discount_pct": 120.0},                       # -8, then 0
        {"order_id": "H", "discount_pct": None, "returned": True},      # 40, then returned
    ])
    ledger, fact = ledger_of(typed)
    assert [tuple(r) for r in ledger.collect()] == [
        (1, "exported", 9, 200292.0, None), (2, "unrecoverable", 8, 200252.0, -40.0), (3, "bad_dates", 7, 200172.0, -80.0),
        (4, "duplicates", 6, 199972.0, -200.0), (5, "quantities", 6, 200152.0, 180.0), (6, "price_range", 6, 152.0, -200000.0),
        (7, "prices_imputed", 6, 212.0, 60.0), (8, "discounts", 6, 220.0, 8.0), (9, "returns", 6, 180.0, -40.0)]
    check_ledger(ledger, fact)
    with pytest.raises(DataQualityError, match="returns"):
        check_ledger(ledger, fact.where("order_id != 'A'"))


def test_an_empty_export_is_worth_nothing(spark):
    ledger, fact = ledger_of(helpers.typed_orders(spark, [{}]).where("false"))
    assert [(r.rows, r.amount) for r in ledger.collect()] == [(0, 0.0)] * 9
    check_ledger(ledger, fact)


def test_effects_add_up_to_the_change(spark):
    rng = random.Random(6)
    rows = [{"category": rng.choice(["Books", "Toys"]), "order_date": dt.date(2024, rng.choice([1, 2, 5]), 3),
             "quantity": float(rng.randrange(4)), "unit_price": rng.choice([3.33, 10.0, 0.07]), "discount_pct": rng.choice([0.0, 15.0]),
             "returned": rng.random() < 0.2} for _ in range(300)]
    rows += [{"category": "Once", "order_date": dt.date(2024, 2, 1), "unit_price": 12.5}, {"category": None, "order_date": dt.date(2024, 7, 1)}]
    sums = defaultdict(lambda: [0.0] * 4)
    for r in rows:
        q, p = r.get("quantity", 1.0), r.get("unit_price", 40.0)
        gross = round(q * (p * (1 - r.get("discount_pct", 0.0) / 100)), 2)
        for i, value in enumerate((q, round(q * p, 2), gross, 0.0 if r.get("returned") else gross)):
            sums[r["category"], r["order_date"].month][i] += value
    got = {(r.category, r.order_year_month): r for r in explain_revenue_change(helpers.fact_rows(spark, rows)).collect()}
    months = [1, 2, 5, 7]
    want = {(c, f"2024-{m:02d}") for c in ("Books", "Toys", "Once") for before, m in zip(months, months[1:])
            if (c, before) in sums or (c, m) in sums}
    assert set(got) == want
    for (category, month), r in got.items():
        m = int(month[-2:])
        u0, l0, g0, n0 = sums[category, months[months.index(m) - 1]]
        u1, l1, g1, n1 = sums[category, m]
        if all((u0, l0, g0, u1, l1, g1)):
            effects = [(u1 - u0) * l0 / u0 * g0 / l0 * n0 / g0, u1 * (l1 / u1 - l0 / u0) * g0 / l0 * n0 / g0,
                       l1 * (g1 / l1 - g0 / l0) * n0 / g0, g1 * (n1 / g1 - n0 / g0)]
        else:
            effects = [n1 - n0, 0, 0, 0]
        found = [r.volume_effect, r.price_mix_effect, r.discount_effect, r.returns_effect]
        assert (r.prev_net_revenue, r.net_revenue, *found) == pytest.approx((n0, n1, *effects), abs=0.011)
        assert abs(sum(found) - r.change) <= 0.02


def test_the_catalogue_recovers_orders_and_completes_names(spark):
    catalog = spark.createDataFrame([("K7", "Kettle 2", "Home", 9.0)], "product_id string, product_name string, category string, unit_cost double")
    typed = helpers.typed_orders(spark, [
        {"order_id": "whole"},
        {"order_id": "costless", "unit_cost": None},
        {"order_id": "nameless", "product_name": None, "category": None},
        {"order_id": "unlisted", "product_id": "k7", "unit_cost": None},
        {"order_id": "undated", "unit_cost": None, "order_date": None},
        # The first copy now counts; the second was kept before.
        {"order_id": "first copy", "unit_cost": None}, {"order_id": "first copy", "unit_cost": 3.0},
        # The first copy was and is whole, so nothing of the second counts.
        {"order_id": "second copy"}, {"order_id": "second copy", "unit_cost": None},
    ])
    got = {r.order_id: tuple(r)[2:] for r in repaired_orders(typed, catalog).collect()}
    assert got == {
        "costless": ("Kettle", "Kitchen", 9.0, True, False, False, True),
        "nameless": ("Kettle 2", "Home", 25.0, False, True, True, False),
        "first copy": ("Kettle", "Kitchen", 9.0, True, False, False, False)}
    without = {r.order_id for r in C.dedupe_keep_first(C.valid_rows(typed)).collect()}
    assert all(row[-1] == (order not in without) for order, row in got.items())
