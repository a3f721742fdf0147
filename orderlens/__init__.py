"""orderlens: e-commerce order analytics on Apache Spark.

Raw daily order exports are typed, cleaned with an auditable rule set, enriched
with money, calendar and customer-segment features, and analysed into KPIs,
breakdowns and ranked, dollar-valued findings.  Every operator is a lazy
``DataFrame -> DataFrame`` transformation built from Spark's own expressions.
"""

from orderlens.config import AnalysisConfig, CleaningConfig, SegmentConfig
from orderlens.errors import DataQualityError, SchemaError

__all__ = [
    "AnalysisConfig",
    "CleaningConfig",
    "SegmentConfig",
    "DataQualityError",
    "SchemaError",
]
