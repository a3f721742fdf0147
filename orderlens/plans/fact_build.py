"""The batch job that turns a raw order export into the fact table and its audit.

Plan shape (one shuffle by order id for deduplication; a few small partial
aggregations for medians, modes, product rates and customer recency):

1. validate the raw schema (fail on missing columns or no rows) and type rows;
2. clean: drop unusable rows, keep the first row per order id, repair;
3. stage the deduplicated rows, then the repaired rows, in the shared work
   folder: the repairs read the deduplicated rows several times (medians,
   modes, fills), and the audit, the quality gate and the features all read
   the repaired rows, so each is computed once and its lineage is cut;
4. count the audit and the quality gate in one job (three one-row
   aggregations) and stop on any violation;
5. derive features and segments and write the fact table (canonical columns
   first), then the audit as JSON beside it.

Every write replaces what an earlier, possibly interrupted, run left behind.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlens.config import CleaningConfig, SegmentConfig
from orderlens.errors import DataQualityError
from orderlens.operators import cleaning as C
from orderlens.operators import features as Fe
from orderlens.operators import quality as Q
from orderlens.schema import AUDIT_SCHEMA, SOURCE_ORDER
from orderlens.session import DEFAULT_BROADCAST_ROWS, scratch_path, stage
from orderlens.sources import facts as io
from orderlens.sources import raw as R


@dataclass
class FactBuild:
    fact: DataFrame     # the written fact table, read back
    audit: DataFrame    # one row of cleaning counters
    checks: DataFrame   # the quality gate, one row per check
    path: str           # folder holding the fact table and the audit


def build_fact(spark: SparkSession, raw: DataFrame, out_dir: str,
               clean_cfg: CleaningConfig | None = None,
               seg_cfg: SegmentConfig | None = None,
               stage_dir: str | None = None,
               partition_by_month: bool = False,
               deduped: DataFrame | None = None,
               extra_columns: Sequence[str] | None = None,
               read_counts: DataFrame | None = None) -> FactBuild:
    """Clean, verify, enrich and write; returns the written table read back.

    ``extra_columns`` are the columns kept beyond those of the fact table, all if not given.

    ``deduped`` may pass an already staged result of the drop and keep-first
    steps over the same ``raw`` (with the same settings), which is then reused.
    ``read_counts`` may pass the row of :func:`~orderlens.operators.cleaning.raw_counts`
    that belongs to it; then ``raw`` needn't hold the rows that were counted before.
    """
    clean_cfg = clean_cfg or CleaningConfig()
    R.validate_schema(raw)
    typed = R.type_orders(raw)
    order_by = [c for c in SOURCE_ORDER if c in typed.columns] or ["order_id"]
    stage_dir = stage_dir or scratch_path(spark, "fact-stage")
    if deduped is None:
        deduped = stage(C.dedupe(C.valid_rows(typed), clean_cfg, order_by), f"{stage_dir}/deduped")
    tagged = stage(C.repair_steps(deduped, clean_cfg), f"{stage_dir}/repaired")
    orders = C.live_orders(tagged, extra_columns)
    # Gate, audit and read counts in one job: three one-row aggregations whose
    # shared repair steps run once.
    counts = ((read_counts or C.raw_counts(typed)).crossJoin(C.tag_counts(tagged))
              .crossJoin(Q.quality_counts(orders, clean_cfg)).collect()[0].asDict())
    rows = Q.check_rows(counts)
    checks = spark.createDataFrame(rows, "check_name string, violations bigint, passed boolean")
    message = Q.failures_message(rows)
    if message:
        raise DataQualityError(message)
    audit = spark.createDataFrame([C.audit_values(counts)], AUDIT_SCHEMA)
    fact = Fe.fact_rows(orders, seg_cfg, broadcast_limit=DEFAULT_BROADCAST_ROWS)
    io.write_fact(fact, io.fact_path(out_dir), partition_by_month=partition_by_month)
    io.write_audit(audit, io.audit_path(out_dir))
    stored = io.read_fact(spark, io.fact_path(out_dir))
    return FactBuild(fact=stored, audit=io.read_audit(spark, io.audit_path(out_dir)),
                     checks=checks, path=out_dir)


def build_fact_from_csv(spark: SparkSession, folder: str, out_dir: str,
                        clean_cfg: CleaningConfig | None = None,
                        seg_cfg: SegmentConfig | None = None) -> FactBuild:
    """The fact table from a folder of plain CSV exports, with the load report beside it.

    Of repeated orders the first usable copy counts, by file path and then by line.  The files are
    parsed once; everything after reads the typed text from the shared work folder.
    """
    raw = stage(R.read_csv_exports(spark, folder), scratch_path(spark, "csv-exports"))
    report = R.load_report(raw)
    report.coalesce(1).write.mode("overwrite").json(io.load_report_path(out_dir))
    R.log_load_report(spark.read.schema(report.schema).json(io.load_report_path(out_dir)))
    return build_fact(spark, raw, out_dir, clean_cfg, seg_cfg, extra_columns=())
