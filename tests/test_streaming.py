"""Order streaming over small made-up export files."""

import datetime as dt

from helpers import export_rows
from orderlens.schema import RAW_TEXT_SCHEMA
from orderlens.streaming import orders as S


def test_daily_totals_stay_the_same_when_a_batch_runs_again(spark, tmp_path):
    landing, paths = str(tmp_path / "landing"), S.StreamPaths(str(tmp_path / "tables"))
    files = [
        export_rows("a", dt.datetime(2024, 5, 2), [("S1", "2024-05-01", "2", "10.50"), ("S2", "2024-05-01", "1", "8")]),
        export_rows("b", dt.datetime(2024, 5, 3), [("S1", "2024-05-01", "2", "10.50"), ("S3", "2024-05-02", "3", "5"),
                                                   ("S4", "2024-05-01", "1", "1.25")]),
    ]
    for rows in files:
        spark.createDataFrame(rows, RAW_TEXT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        S.start_ingest(spark, landing, paths).awaitTermination()

    def totals():
        return {str(r.order_date): (r.orders, r.units, r.gross_revenue) for r in S.daily_sales_table(spark, paths).collect()}

    expected = {"2024-05-01": (3, 4, 30.25), "2024-05-02": (1, 3, 15.0)}
    assert totals() == expected
    # As if the run had stopped before it recorded its last batch.
    commits = tmp_path / "tables/_checkpoints/ingest/commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        (commits / name).unlink()
    S.start_ingest(spark, landing, paths).awaitTermination()
    assert totals() == expected
    assert S.accepted_orders(spark, paths).count() == 4


def test_tables_never_written_are_empty(spark, tmp_path):
    assert S.daily_sales_table(spark, S.StreamPaths(str(tmp_path / "none"))).count() == 0


def test_order_ids_are_kept_outside_the_heap(spark, tmp_path):
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    landing, paths = str(tmp_path / "landing"), S.StreamPaths(str(tmp_path / "tables"))
    rows = export_rows("a", dt.datetime(2024, 5, 2), [("S1", "2024-05-01", "2", "10.50")])
    spark.createDataFrame(rows, RAW_TEXT_SCHEMA).coalesce(1).write.parquet(landing)
    S.start_ingest(spark, landing, paths).awaitTermination()
    assert "RocksDBStateStoreProvider" in (tmp_path / "tables/_checkpoints/ingest/offsets/0").read_text()
    assert spark.conf.get(setting, None) == before


def test_orders_seen_once_are_not_exchanged(spark):
    rows = export_rows("a", dt.datetime(2024, 5, 2), [("S1", "2024-05-01", "2", "10.50"), ("S1", "2024-05-01", "3", "10.50"),
                                                      *[(f"T{i}", "2024-05-01", "1", "8") for i in range(20)]])
    marked = S.mark_orders(S.tag_rows(spark.createDataFrame(rows, RAW_TEXT_SCHEMA).coalesce(1)))
    assert [r.order_id for r in marked.where("part = 'key'").collect()] == ["S1"]
    found = {(r.order_id, r.quantity): (r.reason, r.repeated) for r in S.resolve_batch(marked).collect()}
    assert found.pop(("S1", 3.0)) == ("repeated_order", True)
    assert len(found) == 21 and set(found.values()) == {(None, False)}


def test_order_is_accepted_once_when_a_file_arrives_late(spark, tmp_path):
    landing, paths = str(tmp_path / "landing"), S.StreamPaths(str(tmp_path / "tables"))
    # Made-up files; the second one carries an earlier landing time than the first.
    for name, day, quantity in (("b", 3, "2"), ("a", 2, "5")):
        rows = export_rows(name, dt.datetime(2024, 5, day), [("S1", "2024-05-01", quantity, "10.50")])
        spark.createDataFrame(rows, RAW_TEXT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        S.start_ingest(spark, landing, paths).awaitTermination()
    assert [r.quantity for r in S.accepted_orders(spark, paths).collect()] == [2.0]
    assert [r.reason for r in S.quarantined_rows(spark, paths).collect()] == ["repeated_order"]
    assert {r.export_file: r.repeated_order_rows for r in S.file_quality_table(spark, paths).collect()} == {"a": 1, "b": 0}


def test_orders_are_counted_without_sorting(spark):
    rows = export_rows("a", dt.datetime(2024, 5, 2), [("S1", "2024-05-01", "2", "10.50")])
    marked = S.mark_orders(S.tag_rows(spark.createDataFrame(rows, RAW_TEXT_SCHEMA)))
    assert "Sort" not in marked._jdf.queryExecution().executedPlan().toString()
