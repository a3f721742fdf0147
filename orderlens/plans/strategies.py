"""Compare the cleaning outcome under every price and region repair strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import PRICE_STRATEGIES, REGION_STRATEGIES, CleaningConfig
from orderlens.functions import exprs as X
from orderlens.operators import cleaning as C
from orderlens.operators.features import money_features


def strategy_outcome(deduped: DataFrame, cfg: CleaningConfig) -> DataFrame:
    """One row: rows kept, repairs and drops, and the resulting net revenue."""
    tagged = money_features(C.repair_steps(deduped, cfg))
    live = F.col("_drop_step").isNull()
    return tagged.agg(
        X.count_if(live).alias("rows_out"),
        X.count_if(F.col("unit_price_imputed")).alias("prices_imputed"),
        X.count_if(F.col("_drop_step") == C.PRICE_STEP).alias("rows_dropped_missing_price"),
        X.count_if(F.col("region_fill").isNotNull()).alias("regions_filled"),
        X.count_if(F.col("_drop_step") == C.REGION_STEP).alias("rows_dropped_missing_region"),
        X.dollars(F.sum(F.when(live, X.cents("net_revenue")))).alias("net_revenue"),
    ).select(
        F.lit(cfg.missing_price_strategy).alias("price_strategy"),
        F.lit(cfg.missing_region_strategy).alias("region_strategy"),
        "*",
    )


def cleaning_strategy_matrix(deduped: DataFrame, base: CleaningConfig | None = None) -> DataFrame:
    """One row per (price strategy, region strategy) pair, other settings as
    ``base``.  ``deduped`` is the output of the drop and keep-first steps, shared
    by all six runs."""
    base = base or CleaningConfig()
    out = None
    for price in PRICE_STRATEGIES:
        for region in REGION_STRATEGIES:
            cfg = CleaningConfig(
                drop_duplicate_keys=base.drop_duplicate_keys,
                fix_negative_quantities=base.fix_negative_quantities,
                missing_price_strategy=price,
                missing_region_strategy=region,
                min_valid_price=base.min_valid_price,
                max_valid_price=base.max_valid_price,
            )
            row = strategy_outcome(deduped, cfg)
            out = row if out is None else out.unionByName(row)
    return out
