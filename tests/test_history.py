"""Findings at every month end against one analysis per month end."""

import datetime as dt

from orderlens.operators.rollups import segment_snapshots
from orderlens.plans import history, jobs
from orderlens.plans.analysis import analyze


def test_findings_equal_an_analysis_of_the_orders_up_to_each_month_end(spark, data_dir):
    fact = jobs.fact(spark, str(data_dir / "sf0.001"))
    labels = segment_snapshots(fact).select("customer_id", "as_of", "customer_segment")
    to_date = fact.drop("customer_segment").join(labels, "customer_id").where("order_date <= as_of")
    columns = ("as_of", "rank", "key", "kind", "impact_usd")
    want = {tuple(r[c] for c in columns) for r in analyze(to_date, by=("as_of",), check=False).insights.collect()}
    got = history.insight_history(fact).collect()
    assert {tuple(r[c] for c in columns) for r in got} == want and len(got) == len(want)
    ends = sorted({r.as_of for r in segment_snapshots(fact).select("as_of").distinct().collect()})
    found = {(r.as_of, r.key): r for r in got}
    for (as_of, key), r in found.items():
        at = ends.index(as_of)
        before = found.get((ends[at - 1], key)) if at else None
        assert r.previous_impact_usd == (before.impact_usd if before else None)
        assert r.months_open == (before.months_open if before else 0) + 1
        assert r.dropped_next == (None if as_of == ends[-1] else (ends[at + 1], key) not in found)


def test_totals_hold_until_the_next_month_with_orders(spark):
    rows = [("a", dt.date(2024, 1, 1), 2), ("a", dt.date(2024, 4, 1), 3), ("b", dt.date(2024, 3, 1), 7)]
    months = spark.createDataFrame([(*r, dt.date(2024, 5, 1)) for r in rows], "k string, _month date, n long, _end date")
    got = sorted((r.k, r.as_of.isoformat(), r.n) for r in history.totals_to_date(months, ["k"], ["n"]).collect())
    assert got == [("a", "2024-01-31", 2), ("a", "2024-02-29", 2), ("a", "2024-03-31", 2), ("a", "2024-04-30", 5), ("a", "2024-05-31", 5),
                   ("b", "2024-03-31", 7), ("b", "2024-04-30", 7), ("b", "2024-05-31", 7)]
