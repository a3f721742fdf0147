"""Column names and types of the raw export, typed orders and the fact table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 business columns every raw order export must carry.
REQUIRED_RAW_COLUMNS = (
    "order_id", "order_date", "customer_id", "customer_region", "product_id",
    "product_name", "category", "quantity", "unit_price", "unit_cost",
    "discount_pct", "returned", "return_reason",
)

# Columns describing where a row was delivered: file, line within it, landing time.
INGEST_COLUMNS = ("export_file", "line_no", "ingested_at")

NUMERIC_RAW_COLUMNS = ("quantity", "unit_price", "unit_cost", "discount_pct")

# Source order of raw rows: landing time, then file name, then line in the file.
SOURCE_ORDER = ("ingested_at", "export_file", "line_no")

TYPED_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_region", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("unit_cost", T.DoubleType()),
    T.StructField("discount_pct", T.DoubleType()),
    T.StructField("returned", T.BooleanType()),
    T.StructField("return_reason", T.StringType()),
])

RAW_INGEST_SCHEMA = T.StructType([
    T.StructField("export_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# Raw export as delivered: every business field is text.
RAW_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in REQUIRED_RAW_COLUMNS]
    + list(RAW_INGEST_SCHEMA.fields)
)

# Columns of cleaned orders, in output order.
CLEAN_COLUMNS = (
    "order_id", "order_date", "customer_id", "customer_region", "product_id",
    "product_name", "category", "quantity", "unit_price", "unit_cost",
    "discount_pct", "returned", "return_reason", "quantity_adjusted",
    "unit_price_imputed",
)

# The 27 columns of the stored fact table, in canonical order.
FACT_COLUMNS = (
    "order_id", "order_date", "order_year_month", "month", "customer_id",
    "customer_region", "customer_segment", "product_id", "product_name",
    "category", "quantity", "quantity_adjusted", "unit_price",
    "unit_price_imputed", "unit_cost", "discount_pct", "discounted_unit_price",
    "returned", "return_flag", "return_reason", "gross_revenue", "net_revenue",
    "cogs", "revenue_lost_to_returns", "net_profit", "margin_pct",
    "sku_return_rate",
)

# The columns analysis needs from a stored fact table.
ANALYSIS_COLUMNS = (
    "order_id", "order_date", "month", "customer_id", "customer_region",
    "customer_segment", "product_id", "product_name", "category", "quantity",
    "unit_cost", "discount_pct", "returned", "return_flag", "return_reason",
    "gross_revenue", "net_revenue", "cogs", "revenue_lost_to_returns",
    "net_profit",
)

AUDIT_COLUMNS = (
    "rows_in", "rows_dropped_unrecoverable", "rows_dropped_bad_dates",
    "duplicates_removed", "negative_quantities_fixed",
    "prices_out_of_range_reset", "prices_imputed", "rows_dropped_missing_price",
    "regions_filled_by_customer_mode", "regions_filled_by_global_mode",
    "rows_dropped_missing_region", "return_reasons_filled_unknown",
    "discounts_filled_or_clipped", "rows_out",
)

AUDIT_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in AUDIT_COLUMNS])

INSIGHT_COLUMNS = (
    "key", "kind", "title", "tldr", "impact_usd", "evidence", "action", "owner",
    "horizon",
)

SEGMENTS = ("Champion", "New", "Loyal", "At Risk", "Occasional")
