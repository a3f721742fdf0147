"""Physical plans keep the work in the JVM and shuffle only where they must."""

from helpers import typed_orders
from orderlens.config import AnalysisConfig
from orderlens.operators import cleaning as C
from orderlens.operators import features as Fe
from orderlens.plans import analysis as A
from orderlens.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_limits_each_group_before_the_shuffle(spark):
    df = typed_orders(spark, [{"order_id": "O1"}, {"order_id": "O1"}, {"order_id": "O2"}])
    text = C.dedupe_keep_first(df)._jdf.queryExecution().executedPlan().toString()
    # Rows are exchanged first, so each group is limited once, after it.
    assert "WindowGroupLimit" in text and "Final" in text and "Partial" not in text


def test_build_and_analysis_run_without_python(spark, data_dir):
    sf = str(data_dir / "sf0.001")
    fact = jobs.fact(spark, sf)
    result = A.analyze(fact, AnalysisConfig(), jobs.reason_actions(spark, sf), check=False)
    for df in (result.insights, jobs.clean_orders_job(spark, sf), jobs.sales_cube_job(spark, sf)):
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_small_lookup_tables_are_broadcast_in_the_fact_build(spark, data_dir):
    sf = str(data_dir / "sf0.001")
    clean = C.live_orders(C.repair_steps(jobs.deduped_orders(spark, sf), C.CleaningConfig()))
    text = plan(Fe.fact_rows(clean, broadcast_limit=1_000_000))
    assert text.count("BroadcastHashJoin") >= 2


def test_fact_scan_prunes_columns_and_pushes_slice_filters(spark, data_dir):
    sf = str(data_dir / "sf0.001")
    part = A.slice_orders(jobs.fact(spark, sf), "2024-03-01", "2024-10-31", ["Coastline"], [])
    text = part.select("order_id")._jdf.queryExecution().executedPlan().toString()
    pushed = text.partition("PushedFilters: [")[2].partition("ReadSchema")[0]
    assert "GreaterThanOrEqual(order_date" in pushed and "LessThanOrEqual(order_date" in pushed
    assert "ReadSchema: struct<order_id:string,order_date:date,customer_region:string>" in text
