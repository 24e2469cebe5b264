"""Writing results as text lines, and splitting one result over several outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lines(rows: DataFrame, path: str, text: str, by: Sequence[str] = (), order: Sequence[str] = ()) -> None:
    """Write the column ``text`` as one line per row, in a folder per value of ``by``.

    With ``order``, lines ascend within every file, and over all files where ``by``
    is empty. Large folders are written by several tasks. ``path`` must not exist yet.
    """
    if by:
        rows = rows.hint("rebalance", *by)
        rows = rows.sortWithinPartitions(*by, *order)
    elif order:
        rows = rows.orderBy(*order)
    rows.select(*by, F.col(text).alias("value")).write.partitionBy(*by).text(path)


def route(rows: DataFrame, path: str, by: str, checkpoint: str | None = None) -> None:
    """Store rows in a folder per value of ``by``, such as matched and unmatched payments.

    One pass writes all outputs. A streaming ``rows`` is written until its present
    input ends; ``checkpoint`` is then the folder from which a later call goes on.
    """
    if rows.isStreaming:
        query = rows.writeStream.partitionBy(by).option("checkpointLocation", checkpoint)
        query.trigger(availableNow=True).start(path, format="parquet").awaitTermination()
    else:
        rows.write.partitionBy(by).parquet(path)


def show_labelled(rows: DataFrame, label: str, n: int = 20) -> None:
    """Print a label and the first ``n`` rows, whole; of a stream, those of each batch until its input ends."""
    if rows.isStreaming:
        show = lambda batch, number: show_labelled(batch, f"{label} {number}", n)
        rows.writeStream.foreachBatch(show).trigger(availableNow=True).start().awaitTermination()
    else:
        print(f"{label}>")
        rows.show(n, truncate=False)
