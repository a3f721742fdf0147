"""Whole-analysis jobs: every saved view analysed together equals each view
analysed on its own; writers and readers round-trip."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.config import AnalysisConfig
from orderlens.errors import DataQualityError
from orderlens.plans import analysis as A
from orderlens.plans import jobs
from orderlens.plans.totals import day_totals
from orderlens.session import scratch_path
from orderlens.sources import facts as io


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.001")


def test_saved_views_equal_one_view_at_a_time(spark, small):
    fact = jobs.fact(spark, small)
    actions = jobs.reason_actions(spark, small)
    slices = jobs.table(spark, small, "saved_slices")
    together = A.analyze_saved_slices(fact, slices, AnalysisConfig(), actions)
    got = {}
    for r in together.insights.collect():
        got.setdefault(r["slice_id"], []).append((r["rank"], r["key"], r["kind"], round(r["impact_usd"], 6)))
    empty = {r["slice_id"] for r in together.empty_slices.collect()}
    for view in slices.collect():
        part = fact.where(A.slice_predicate(view["start_date"], view["end_date"],
                                            view["regions"] or [], view["categories"] or []))
        if view["start_date"] is None or view["end_date"] is None:
            lo, hi = view["start_date"], view["end_date"]
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col("order_date") >= F.lit(lo))
            if hi is not None:
                cond = cond & (F.col("order_date") <= F.lit(hi))
            part = fact.where(cond & A.slice_predicate(None, None, view["regions"] or [],
                                                       view["categories"] or []))
        if part.isEmpty():
            assert view["slice_id"] in empty
            assert view["slice_id"] not in got
            continue
        alone = A.analyze(part, AnalysisConfig(), actions, check=False).insights.collect()
        want = [(r["rank"], r["key"], r["kind"], round(r["impact_usd"], 6)) for r in alone]
        assert sorted(got.get(view["slice_id"], [])) == sorted(want), view["slice_id"]


def test_fact_round_trip_partitioned(spark, small):
    fact = jobs.fact(spark, small)
    path = scratch_path(spark, "rt")
    io.write_fact(fact, path, partition_by_month=True)
    back = io.read_fact(spark, path)
    assert back.columns == fact.columns
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0


def test_read_fact_errors(spark, small):
    fact = jobs.fact(spark, small)
    path = scratch_path(spark, "bad")
    fact.drop("net_profit").write.parquet(path)
    with pytest.raises(DataQualityError, match="net_profit"):
        io.read_fact(spark, path)
    with pytest.raises(FileNotFoundError):
        io.read_fact(spark, scratch_path(spark, "absent"))
    empty = scratch_path(spark, "empty")
    fact.limit(0).write.parquet(empty)
    with pytest.raises(ValueError):
        io.read_fact(spark, empty)


def test_audit_json_absent_or_corrupt_is_no_rows(spark, tmp_path):
    assert io.read_audit(spark, str(tmp_path / "none.json")).count() == 0
    bad = tmp_path / "bad.json"
    bad.write_text("{not json")
    assert io.read_audit(spark, str(bad)).count() == 0


def test_report_tables_are_rewritten(spark, small):
    out = {r["table_name"]: r["rows"] for r in jobs.write_report_tables_job(spark, small).collect()}
    assert set(out) == {"kpis", "monthly_trend", "seasonal_drops", "category_performance",
                        "regional_performance", "top_return_drivers", "segment_summary", "insights"}
    assert out["kpis"] == 1 and out["insights"] <= 5


def test_strategy_matrix_rows_match_single_runs(spark, small):
    matrix = {(r["price_strategy"], r["region_strategy"]): r
              for r in jobs.cleaning_strategy_matrix_job(spark, small).collect()}
    assert len(matrix) == 6
    default = jobs.cleaning_audit_job(spark, small).collect()[0]
    row = matrix[("median", "mode")]
    assert row["rows_out"] == default["rows_out"]
    assert row["prices_imputed"] == default["prices_imputed"]
    assert row["regions_filled"] == (default["regions_filled_by_customer_mode"]
                                     + default["regions_filled_by_global_mode"])
    net = jobs.kpis_job(spark, small).collect()[0]["net_revenue"]
    assert row["net_revenue"] == pytest.approx(net)
    assert matrix[("drop", "drop")]["prices_imputed"] == 0


def test_slice_job_is_an_error_when_empty(spark, small):
    with pytest.raises(ValueError):
        A.analyze_slice(jobs.fact(spark, small), dt.date(1990, 1, 1), dt.date(1990, 2, 1))


def test_slices_from_day_totals_equal_the_analysis_of_their_orders(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    fact, actions, cfg = jobs.fact(spark, folder), jobs.reason_actions(spark, folder), AnalysisConfig(min_sku_volume=5)
    totals = day_totals(fact)
    for args in (("2024-10-31", "2023-03-05", ["Coastline", "Highland"], []), (None, "2024-06-30", [], ["Footwear", "Audio"])):
        want = A.analyze_slice(fact, *args, cfg, actions).insights.collect()
        assert A.slice_insights(fact, totals, *args, cfg, actions).collect() == want and want
    with pytest.raises(ValueError, match="no rows"):
        A.slice_insights(fact, totals, "2024-01-01", "2024-12-31", ["Nowhere"])
    slices = jobs.table(spark, folder, "saved_slices")
    result = A.analyze_saved_slices(fact, slices, cfg, actions, totals)
    want = A.analyze(A.sliced_fact(fact, slices), cfg, actions, by=("slice_id",), check=False).insights
    assert result.insights.collect() == want.select(*result.insights.columns).orderBy("slice_id", "rank").collect()
