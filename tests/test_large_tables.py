"""Steps over every order hold no more per task as the table grows."""

import datetime as dt
from contextlib import contextmanager

from helpers import fact_rows, typed_orders
from orderlens.operators import cleaning as C
from orderlens.operators import features as Fe
from orderlens.operators import metrics as M
from orderlens.operators.catalog_repair import repaired_orders
from orderlens.operators.hotspots import return_hotspots
from orderlens.operators.sampling import inject_defects, orders_as_text
from orderlens.session import ROWS_PER_TASK, size_shuffles, stage
from orderlens.sources import csv_export
from orderlens.sources.facts import write_fact
from pyspark.sql import functions as F


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


@contextmanager
def exchanges_as_planned(spark):
    """Small tables are exchanged like large ones: no join is turned into a broadcast, no partitions are merged."""
    values = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_shuffles_are_sized_by_rows_and_never_lowered(spark):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    try:
        size_shuffles(spark, 1)
        assert spark.conf.get(setting) == before
        size_shuffles(spark, 300 * ROWS_PER_TASK + 1)
        assert spark.conf.get(setting) == "301"
    finally:
        spark.conf.set(setting, before)


def test_keeping_first_rows_sorts_once_after_the_exchange(spark):
    rows = typed_orders(spark, [{"order_id": "A", "quantity": 1.0}, {"order_id": "A", "quantity": 2.0}, {"order_id": "B"}])
    kept = C.dedupe_keep_first(rows)
    assert sorted((r.order_id, r.quantity) for r in kept.collect()) == [("A", 1.0), ("B", 1.0)]
    steps = plan(C.dedupe_keep_first(rows))
    exchange = next(i for i, line in enumerate(steps) if "Exchange" in line)
    assert [i < exchange for i, line in enumerate(steps) if "Sort [" in line] == [True]


def test_reasons_are_counted_before_the_most_frequent_is_chosen(spark):
    reasons = ["Worn", "Late", "Late", "Bent", "Bent", None]
    fact = fact_rows(spark, [{"returned": True, "return_reason": r} for r in reasons] + [{"product_id": "K8", "return_reason": "Late"}])
    products = M.product_returns(fact)
    assert {r.product_id: (r.orders, r.returned_orders, r.top_return_reason) for r in products.collect()} == {
        "K7": (6, 6, "Bent"), "K8": (1, 0, "")}
    first = [line for line in plan(products) if "Aggregate(" in line][-1]
    assert " HashAggregate(" in first


def test_csv_text_is_split_into_files_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_export, "ROWS_PER_FILE", 2)
    csv_export.write_text_csv(spark.range(5).coalesce(1), str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("*.csv"))) == 3


def test_orders_of_a_large_customer_do_not_meet_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(Fe, "MANY_ORDERS", 5, raising=False)
    rows = typed_orders(spark, [{"customer_id": "shop"}] * 12 + [{"customer_id": "C2"}, {"customer_id": "C3"}]).repartition(4, "order_id")
    with exchanges_as_planned(spark):
        got = Fe.with_segments(rows, broadcast_limit=1).select("order_id", "customer_id", "customer_segment", F.spark_partition_id().alias("task")).collect()
    assert len({r.task for r in got if r.customer_id == "shop"}) > 1
    assert sorted((r.order_id, r.customer_segment) for r in got) == sorted(
        (r.order_id, r.customer_segment) for r in Fe.with_segments(rows, broadcast_limit=10).collect())


def test_only_repeated_orders_are_exchanged(spark):
    rows = typed_orders(spark, [{"order_id": "A", "quantity": 1.0}, {"order_id": "A", "quantity": 2.0}] + [{}] * 20).coalesce(1)
    with exchanges_as_planned(spark):
        got = C.dedupe(rows, C.CleaningConfig()).select("order_id", "quantity", F.spark_partition_id().alias("task")).collect()
    assert len(got) == 21 and [r.quantity for r in got if r.order_id == "A"] == [1.0]
    assert len({r.task for r in got if r.order_id != "A"}) == 1


def test_many_repeated_orders_are_all_exchanged(spark, monkeypatch):
    monkeypatch.setattr(C, "REPEATED_ORDERS", 1)
    rows = typed_orders(spark, [{"order_id": o, "quantity": q} for q in (1.0, 2.0) for o in "ABC"])
    assert sorted((r.order_id, r.quantity) for r in C.dedupe(rows, C.CleaningConfig()).collect()) == [("A", 1.0), ("B", 1.0), ("C", 1.0)]


def test_slices_are_counted_once_for_both_sides_of_their_comparison(spark):
    found = return_hotspots(fact_rows(spark, [{}]))
    assert sum("Expand" in line for line in plan(found)) <= 1


def test_catalogue_repairs_sort_orders_after_the_exchange(spark):
    catalog = spark.createDataFrame([("K7", 25.0, "Kettle", "Kitchen")], "product_id string, unit_cost double, product_name string, category string")
    steps = plan(repaired_orders(typed_orders(spark, [{"unit_cost": None}]), catalog))
    exchange = next(i for i, line in enumerate(steps) if "Exchange hashpartitioning(order_id" in line)
    assert all(i < exchange for i, line in enumerate(steps) if "Sort [" in line)


def test_untouched_orders_are_not_exchanged_to_inject_defects(spark):
    text = orders_as_text(typed_orders(spark, [{}] * 100))
    with exchanges_as_planned(spark):
        out = inject_defects(text, 0.2)
        assert not any("SortMergeJoin" in line for line in plan(out))
        rows = out.collect()
    assert len(rows) == 102 and sum(r.defect is not None for r in rows) == 20


def test_intermediate_tables_are_written_with_zstd(spark, tmp_path):
    orders = typed_orders(spark, [{}, {}])
    assert stage(orders, str(tmp_path / "orders")).count() == 2
    assert all(path.name.endswith(".zstd.parquet") for path in (tmp_path / "orders").glob("part-*"))


def test_fact_table_is_written_with_zstd(spark, tmp_path):
    write_fact(fact_rows(spark, [{}, {}]), str(tmp_path / "fact"))
    files = list((tmp_path / "fact").glob("part-*"))
    assert files and all(path.name.endswith(".zstd.parquet") for path in files)


def test_orders_are_not_exchanged_for_the_segments_of_many_customers(spark, monkeypatch):
    # Few places, so that many customers with different segments share one.
    monkeypatch.setattr(Fe, "PLACES", 1, raising=False)
    monkeypatch.setattr(Fe, "PLACES_PER_TEXT", 7, raising=False)
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=3 * i) for i in range(200)]
    rows = typed_orders(spark, [{"customer_id": f"C{i % 120}" if i else None, "order_date": day} for i, day in enumerate(days)]).coalesce(1)
    columns = ["order_id", "customer_id", "customer_segment"]
    want = Fe.with_segments(rows, broadcast_limit=1000).select(columns).collect()
    with exchanges_as_planned(spark):
        got = Fe.with_segments(rows, broadcast_limit=10).select(*columns, F.spark_partition_id().alias("task")).collect()
        monkeypatch.setattr(Fe, "CUSTOMERS_AS_TEXT", 0, raising=False)
        exchanged = Fe.with_segments(rows, broadcast_limit=10).select(columns).collect()
    assert {r.task for r in got} == {0}
    assert len({r.customer_segment for r in want}) > 2
    assert sorted(r[:3] for r in got if r.customer_id) == sorted(tuple(r) for r in want if r.customer_id) == sorted(
        tuple(r) for r in exchanged if r.customer_id)
    assert [r.customer_segment for r in got if r.customer_id is None] == [None]
