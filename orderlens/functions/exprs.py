"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that a raw export uses for "no value"; matched exactly as written.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Raw flag values read as true, and those read as false.
TRUE_TOKENS = ("True", "true", "TRUE", "1")
FALSE_TOKENS = ("False", "false", "FALSE", "0")

# A decimal number in plain or exponent notation, white space around it allowed.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Year-month-day joined by hyphens; month and day may lack a leading zero.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

_INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """The text, or NULL when it is one of the null tokens."""
    c = col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def _readable(c: str | Column, tokens: Iterable[str]) -> Column:
    """The text for strict parsing.  No default null token reads as a number or date, so only
    others need the check."""
    return col(c) if tokens is NULL_TOKENS else null_token(c, tokens)


def parse_number(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Decimal text to double; junk, null tokens and infinities become NULL."""
    txt = _readable(c, tokens)
    # The cast allows the same white space as the pattern.
    value = txt.try_cast("double")
    return F.when(txt.rlike(NUMBER_PATTERN) & (F.abs(value) != F.lit(_INF)), value)


def parse_date(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Strict year-month-day text to date; anything else becomes NULL."""
    txt = _readable(c, tokens)
    return F.when(txt.rlike(DATE_PATTERN), txt.try_cast("date"))


def parse_flag(c: str | Column) -> Column:
    """True exactly for the true tokens; everything else, NULL included, is false."""
    return F.coalesce(col(c).isin(list(TRUE_TOKENS)), F.lit(False))


def known_flag(c: str | Column) -> Column:
    return F.coalesce(col(c).isin(list(TRUE_TOKENS) + list(FALSE_TOKENS)), F.lit(False))


def _c(c: str | Column) -> Column:
    """A column from a Column or a SQL expression text (a column name is one)."""
    return F.expr(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves to even on the scaled value."""
    scale = float(10 ** digits)
    if isinstance(c, str):
        return F.expr(f"rint(({c}) * {scale}) / {scale}")
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def cents_sql(c: str) -> str:
    return f"CAST(rint(({c}) * 100.0) AS BIGINT)"


def cents(c: str | Column) -> Column:
    """A 2-dp money value as whole cents, so sums are exact and order-free."""
    if isinstance(c, str):
        return F.expr(cents_sql(c))
    return F.rint(c * F.lit(100.0)).cast("long")


def sum_cents(c: str) -> Column:
    return F.expr(f"sum({cents_sql(c)})")


def dollars(cents_col: str | Column) -> Column:
    """Whole cents back to dollars."""
    if isinstance(cents_col, str):
        return F.expr(f"CAST(({cents_col}) AS DOUBLE) / 100.0")
    return cents_col.cast("double") / F.lit(100.0)


def ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """scale * num / den, NULL when the denominator is 0 or NULL."""
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(
            f"CASE WHEN CAST(({den}) AS DOUBLE) != 0 "
            f"THEN {float(scale)} * CAST(({num}) AS DOUBLE) / CAST(({den}) AS DOUBLE) END"
        )
    d = _c(den).cast("double")
    return F.when(d != 0, F.lit(scale) * _c(num).cast("double") / d)


def count_if_sql(cond: str) -> str:
    return f"CAST(coalesce(sum(CASE WHEN {cond} THEN 1 ELSE 0 END), 0) AS BIGINT)"


def count_if(cond: str | Column) -> Column:
    """Rows where ``cond`` holds (0 when none)."""
    if isinstance(cond, str):
        return F.expr(f"CAST(coalesce(sum(CASE WHEN {cond} THEN 1 ELSE 0 END), 0) AS BIGINT)")
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")


def money_sql(c: str) -> str:
    """SQL for an amount in whole dollars, such as 12,345 USD; NULL gives 'no amount'."""
    return f"coalesce(concat(format_number(CAST(({c}) AS DOUBLE), 0), ' USD'), 'no amount')"


def pct_sql(c: str, digits: int = 1) -> str:
    x = f"CAST(({c}) AS DOUBLE)"
    return f"CASE WHEN {x} IS NULL THEN '—' ELSE concat(format_string('%.{digits}f', {x}), '%') END"


def num_sql(c: str, digits: int = 1) -> str:
    x = f"CAST(({c}) AS DOUBLE)"
    return f"CASE WHEN {x} IS NULL THEN '—' ELSE format_string('%.{digits}f', {x}) END"


def money_text(c: str) -> Column:
    return F.expr(money_sql(c))


def pct_text(c: str, digits: int = 1) -> Column:
    return F.expr(pct_sql(c, digits))


def num_text(c: str, digits: int = 1) -> Column:
    return F.expr(num_sql(c, digits))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / F.lit(86400)).cast("int"))
