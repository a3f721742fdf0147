"""The approximate median fill meets its rank bound."""

from pyspark.sql import functions as F

from helpers import typed_orders
from orderlens.operators import cleaning as C


def test_approximate_median_is_within_the_rank_bound(spark):
    prices = [float(p) for p in range(1, 2001)] + [None] * 50
    df = C.reset_out_of_range_price(typed_orders(spark, [{"unit_price": p} for p in prices]))
    out = C.impute_price_median_approx(df)
    filled = {r["unit_price"] for r in out.where("unit_price_imputed").collect()}
    assert len(filled) == 1
    m = filled.pop()
    known = [p for p in prices if p is not None]
    assert sum(p <= m for p in known) >= 0.499 * len(known)
    assert sum(p >= m for p in known) >= 0.499 * len(known)
    kept = out.where(~F.col("unit_price_imputed")).select("unit_price").collect()
    assert sorted(r[0] for r in kept) == sorted(known)
