"""Rendering values as SQL text for generated INSERT and UPDATE statements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from windrose.functions.timecols import utc_text


def plain_decimal(c: Column) -> Column:
    """A decimal as plain text with no exponent and no trailing fractional zeros."""
    # Outside ANSI mode, small values are cast to text with an exponent.
    digits = F.trim(F.to_char(F.abs(c).cast("decimal(38,19)"), F.lit(f"{'9' * 18}0D{'9' * 19}")))
    digits = F.concat(F.when(c < 0, "-").otherwise(""), digits)
    s = F.when(c.cast("string").contains("E"), digits).otherwise(c.cast("string"))
    stripped = F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(s.contains("."), stripped).otherwise(s)


def quoted_or_null_text(c: Column) -> Column:
    """'<value>' with a null written as the quoted text 'null'."""
    return F.concat(F.lit("'"), F.coalesce(c.cast("string"), F.lit("null")), F.lit("'"))


def quoted_or_bare_null(c: Column) -> Column:
    """'<value>', or a bare null."""
    return F.coalesce(F.concat(F.lit("'"), c.cast("string"), F.lit("'")), F.lit("null"))


def bare_or_null(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def sql_timestamp_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss.0`` in UTC (whole seconds)."""
    return F.concat(utc_text(ts, "yyyy-MM-dd HH:mm:ss"), F.lit(".0"))
