"""Text inputs: lines of files or streams, and headerless comma-separated events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windrose.sources.tables import SCHEMAS

# Event kinds and the table whose column order their lines follow; the time
# unit of ``ts`` is seconds except for marketing events (milliseconds).
EVENT_KINDS = {
    "behavior": ("user_behavior", "s"),
    "marketing": ("marketing_events", "ms"),
    "ad_click": ("ad_clicks", "s"),
    "login": ("login_events", "s"),
    "order": ("order_events", "s"),
    "receipt": ("receipts", "s"),
}


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Lines of text files as ``value``, with the file each line came from."""
    reader = spark.readStream if streaming else spark.read
    df = reader.text(path)
    return df.select("value", F.col("_metadata.file_path").alias("file"))


def _fields(kind: str) -> tuple[list[T.StructField], str]:
    table, unit = EVENT_KINDS[kind]
    return [f for f in SCHEMAS[table].fields if f.name != "seq"], unit


def _judged_events(lines: DataFrame, kind: str, col: str) -> DataFrame:
    fields, unit = _fields(kind)
    parts = F.split(F.col(col), ",", -1)
    typed, bad = [], F.lit(False)
    for i, f in enumerate(fields):
        text = F.get(parts, i)
        text = F.when(text != "", text)
        value = text if isinstance(f.dataType, T.StringType) else text.try_cast(f.dataType)
        bad = bad | (text.isNotNull() & value.isNull())
        if f.name == "ts":
            value = F.timestamp_seconds(value) if unit == "s" else F.timestamp_millis(value)
        typed.append(value.alias(f.name))
    ok = (F.size(parts) == len(fields)) & ~bad
    return lines.select("*", *typed, F.coalesce(ok, F.lit(False)).alias("_ok"))


def parse_events(lines: DataFrame, kind: str, col: str = "line") -> DataFrame:
    """Headerless comma-separated event lines (no quoting) as typed rows.

    A line must have exactly the kind's number of fields; an empty field is
    null; a number that does not parse rejects the line. Other columns of
    ``lines`` (such as ``seq``) are kept in front.
    """
    fields, _ = _fields(kind)
    keep = [c for c in lines.columns if c != col]
    judged = _judged_events(lines, kind, col)
    return judged.where("_ok").select(*keep, *[f.name for f in fields])


def event_rejects(lines: DataFrame, kind: str, col: str = "line") -> DataFrame:
    """Lines that ``parse_events`` rejects, with their raw text."""
    keep = [c for c in lines.columns if c != col]
    return _judged_events(lines, kind, col).where(~F.col("_ok")).select(*keep, col)


def render_events(rows: DataFrame, kind: str, col: str = "line") -> DataFrame:
    """The inverse of ``parse_events`` for epoch-valued rows: fields joined by ',', null as empty."""
    fields, _ = _fields(kind)
    keep = [c for c in rows.columns if c not in {f.name for f in fields}]
    text = F.concat_ws(",", *[F.coalesce(F.col(f.name).cast("string"), F.lit("")) for f in fields])
    return rows.select(*keep, text.alias(col))
