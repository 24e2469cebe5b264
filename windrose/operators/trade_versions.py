"""One current row per fill, from dumps that hold it again and again.

For each column, a fill keeps the latest value and which version gave it. The later of
two such values is the same in whichever order they are compared, so dumps can be merged
one after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrose.sources.dumps import accepted
from windrose.sources.tables import TRADE_COLUMNS

KEYS = ["orderid", "matchedid"]
VALUES = [c for c in TRADE_COLUMNS if c not in KEYS]


def fill_versions(judged: DataFrame) -> DataFrame:
    """The latest values of each fill on judged export lines: both keys, and per column its version and value.

    The version is ``lastupdated``, null before all others, and then the line's ``seq``. A
    column that a line's header lacks has none there.
    """
    version = F.struct(F.col("lastupdated").alias("at"), "seq")
    value = lambda c: F.when(F.array_contains("names", c), F.struct(version.alias("version"), F.col(c).alias("value"))).alias(c)
    return merge_versions(accepted(judged).select(*KEYS, version.alias("version"), *[value(c) for c in VALUES]))


def merge_versions(versions: DataFrame) -> DataFrame:
    """One row per fill out of several, such as a stored table and what a further dump holds."""
    return versions.groupBy(*KEYS).agg(*[F.max(c).alias(c) for c in ("version", *VALUES)])


def current_trades(versions: DataFrame) -> DataFrame:
    """The values alone: seq of the latest version and the 32 columns."""
    return versions.select(F.col("version.seq").alias("seq"), *[c if c in KEYS else F.col(f"{c}.value").alias(c) for c in TRADE_COLUMNS])
