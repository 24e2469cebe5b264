"""Top-n per group.

``row_number() <= n`` over a partition is planned by Spark as a
``WindowGroupLimit``: each task keeps only its best ``n`` rows per group before
the shuffle, so a group with millions of keys never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep ranks 1..n per group; ties are broken by the later entries of ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
