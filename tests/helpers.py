"""Small hand-built order tables for unit tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from orderlens.schema import RAW_TEXT_SCHEMA, TYPED_SCHEMA

# A made-up kettle sale.
DEFAULTS = {
    "order_id": "O1", "customer_id": "C1", "customer_region": "Lakes", "order_date": dt.date(2024, 3, 14),
    "product_id": "K7", "product_name": "Kettle", "category": "Kitchen",
    "quantity": 1.0, "unit_price": 40.0, "unit_cost": 25.0, "discount_pct": 0.0,
    "returned": False, "return_reason": None,
}

POSITIONED = T.StructType(list(TYPED_SCHEMA.fields) + [
    T.StructField("export_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])


def typed_orders(spark, rows: list[dict]):
    """Typed order rows: defaults overridden per row; each row gets its own id
    and a source position unless given."""
    out = []
    for i, r in enumerate(rows):
        row = dict(DEFAULTS, order_id=f"O{i + 1}")
        row.update(r)
        row.setdefault("export_file", "f1.csv")
        row.setdefault("line_no", i + 1)
        row.setdefault("ingested_at", dt.datetime(2024, 1, 6, 1, 0))
        out.append(tuple(row[f.name] for f in POSITIONED.fields))
    return spark.createDataFrame(out, POSITIONED)


def fact_rows(spark, rows: list[dict], segment: str = "Champion"):
    """Fact rows built by the library's own feature step from typed rows."""
    from orderlens.operators import features as Fe
    base = typed_orders(spark, rows)
    df = base.withColumns({
        "quantity": base["quantity"].cast("long"),
        "quantity_adjusted": base["quantity"] < 0,
        "unit_price_imputed": base["unit_price"].isNull(),
    })
    df = Fe.money_features(Fe.calendar_features(df))
    seg = {r.get("customer_id", "C1"): r.get("segment", segment) for r in rows}
    from pyspark.sql import functions as F
    mapping = F.create_map(*[x for k, v in seg.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn("customer_segment", mapping[F.col("customer_id")]) \
        .withColumn("sku_return_rate", F.lit(None).cast("double"))


def export_rows(name, landed, orders):
    """Raw text rows of one made-up export file: order id, day, quantity and price of each."""
    base = {"customer_id": "C7", "customer_region": "Lakes", "product_id": "P3", "product_name": "Kettle",
            "category": "Kitchen", "unit_cost": "4", "discount_pct": "0", "returned": "no", "return_reason": None,
            "export_file": name, "ingested_at": landed}
    rows = [base | {"line_no": i, "order_id": o, "order_date": day, "quantity": q, "unit_price": price}
            for i, (o, day, q, price) in enumerate(orders)]
    return [tuple(row[f] for f in RAW_TEXT_SCHEMA.fieldNames()) for row in rows]
