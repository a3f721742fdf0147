"""Plain CSV exports, without ingestion columns, on made-up rows."""

import csv

import pytest

from orderlens.config import CleaningConfig
from orderlens.errors import SchemaError
from orderlens.operators.cleaning import clean_orders
from orderlens.plans.fact_build import build_fact_from_csv
from orderlens.schema import FACT_COLUMNS, REQUIRED_RAW_COLUMNS
from orderlens.sources.raw import read_csv_exports, read_raw_csv, read_raw_orders


def test_first_row_by_file_and_line_is_kept(spark, tmp_path):
    line = "{},2024-02-03,C1,Lakes,P1,Kettle,Kitchen,{},9.5,4,0,no,"
    header = ",".join(REQUIRED_RAW_COLUMNS)
    (tmp_path / "day-1.csv").write_text("\n".join([header, line.format("A", 3), line.format("A", 4), line.format("B", 5)]))
    (tmp_path / "day-2.csv").write_text("\n".join([header, line.format("B", 6), line.format("C", 7)]))
    orders = clean_orders(read_raw_orders(read_raw_csv(spark, str(tmp_path))), CleaningConfig()).orders
    assert {r.order_id: r.quantity for r in orders.collect()} == {"A": 3, "B": 5, "C": 7}


def write_export(path, columns, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, lineterminator="\n", extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)


# A made-up order with commas, quotes, a line break and other scripts in its values.
ORDER = {
    "order_id": "A", "order_date": "2024-02-03", "customer_id": "C1", "customer_region": "Lakes", "product_id": "P1",
    "product_name": 'Kettle "Große", 2 l\n茶', "category": "Kitchen", "quantity": "3", "unit_price": "9.5", "unit_cost": "4",
    "discount_pct": "0", "returned": "no", "return_reason": "", "note": "x",
}


def test_columns_are_bound_by_each_files_header(spark, tmp_path):
    (tmp_path / "in" / "deep").mkdir(parents=True)
    columns = list(REQUIRED_RAW_COLUMNS)
    write_export(tmp_path / "in" / "1.csv", columns[::-1], [ORDER, ORDER | {"quantity": "4"}, ORDER | {"order_id": "B", "unit_cost": "junk"}])
    write_export(tmp_path / "in" / "2.csv", ["note", *columns], [ORDER | {"quantity": "5"}, ORDER | {"order_id": "B", "quantity": "6"}])
    write_export(tmp_path / "in" / "deep" / "3.csv", columns[::-1], [ORDER | {"order_id": "C", "quantity": "7", "returned": "True"}])
    built = build_fact_from_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    rows = {r.order_id: r for r in built.fact.collect()}
    assert built.fact.columns == list(FACT_COLUMNS)
    assert {k: r.quantity for k, r in rows.items()} == {"A": 3, "B": 6, "C": 7}
    assert {r.product_name for r in rows.values()} == {ORDER["product_name"]}
    assert (rows["A"].return_reason, rows["C"].return_reason) == (None, "Unknown")
    report = {r.column_name: (r.rows, r.unreadable) for r in spark.read.json(str(tmp_path / "out" / "load_report.json")).collect()}
    assert report == {c: (6, 0) for c in ("quantity", "unit_price", "discount_pct", "order_date")} | {"unit_cost": (6, 1), "returned": (6, 5)}
    assert built.audit.first().duplicates_removed == 2


def test_a_file_without_a_required_column_is_named(spark, tmp_path):
    write_export(tmp_path / "good.csv", list(REQUIRED_RAW_COLUMNS), [ORDER])
    write_export(tmp_path / "bad.csv", [c for c in REQUIRED_RAW_COLUMNS if c != "unit_cost"], [ORDER])
    with pytest.raises(SchemaError, match=r"1 files lack required columns: .*bad\.csv \(unit_cost\)"):
        read_csv_exports(spark, str(tmp_path))


def test_folders_without_files_or_rows_are_errors(spark, tmp_path):
    with pytest.raises(SchemaError, match="no CSV files"):
        read_csv_exports(spark, str(tmp_path))
    write_export(tmp_path / "empty.csv", list(REQUIRED_RAW_COLUMNS), [])
    with pytest.raises(SchemaError, match="no rows"):
        build_fact_from_csv(spark, str(tmp_path), str(tmp_path / "out"))
