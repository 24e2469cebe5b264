"""Exact search for the largest inner products, pruned by segment statistics.

Every vector is cut into equal segments. A segment's mean and deviation bound how
close two vectors can be: for segments of ``w`` components the squared distance is
at least ``w * ((mean - mean')**2 + (deviation - deviation')**2)``, hence the inner
product is at most ``w * (mean * mean' + deviation * deviation')``. Bounds are summed
over few segments first, then over more, and exact products are computed only for
the vectors that can still be among the best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrose.llm.vectors import finite, matrix, width
from windrose.session import materialize

#: Segments of the successive bounds, coarse to fine.
LEVELS = (4, 16)
#: Vectors and queries that meet in one task at most, on average.
CANDIDATES, QUERIES = 16_384, 2_048


def _statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations by segment, scaled so that a dot product gives the bound."""
    padding = -rows.shape[1] % segments
    parts = np.pad(rows, ((0, 0), (0, padding))).reshape(len(rows), segments, -1)
    scale = np.sqrt(parts.shape[2])
    return np.concatenate([parts.mean(axis=2), parts.std(axis=2)], axis=1) * scale


def best_products(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int
) -> list[tuple[int, int, int]]:
    """(query, id, product) of the ``k`` best rows of each query, its own row left out.

    Products are whole numbers; equal ones go to the smaller id.
    """
    bounds = [(_statistics(queries, s), _statistics(rows, s)) for s in LEVELS]
    coarse, found = bounds[0][0] @ bounds[0][1].T, []
    # Far above the rounding of a bound, far below the step between whole products.
    slack = 1e-9 * (1 + np.abs(coarse).max(initial=0))
    for i, query in enumerate(query_ids):
        left = np.flatnonzero(ids != query)
        if len(left) > k:
            first = left[np.argpartition(-coarse[i, left], k - 1)[:k]]
            least = (rows[first] @ queries[i]).min() - slack
            left = left[coarse[i, left] >= least]
            for mine, theirs in bounds[1:]:
                left = left[theirs[left] @ mine[i] >= least]
        products = rows[left] @ queries[i]
        for j in np.lexsort((ids[left], -products))[:k]:
            found.append((int(query), int(ids[left[j]]), int(products[j])))
    return found


def top_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: float = 256.0,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, exactly.

    Components are scaled and rounded down to whole numbers first. ``is_query``
    picks the queries by their columns; all rows but the query's own are
    candidates. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``,
    with equal scores in order of id, and fewer than ``k`` rows if there are fewer
    candidates. Vectors that are null, empty or hold a null or non-finite component
    take no part; shorter ones count as ending in zeros. Products must stay below
    2**53. An empty table gives an empty result.

    Queries and candidates are dealt into blocks of bounded size, and each pair of
    blocks is one group; only its best rows leave it.
    """
    rows = vectors.where(finite(vector_column)).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    rows = materialize(rows)
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    components = width(rows, "vector")
    across, down = -(-total // CANDIDATES) or 1, -(-asked // QUERIES) or 1
    deal = F.xxhash64("id", "vector")
    candidates = rows.select(
        "id", "vector", F.lit(False).alias("asks"), F.pmod(deal, F.lit(across)).alias("column"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(down - 1).cast("long"))).alias("row"),
    )
    queries = rows.where("is_query").select(
        "id", "vector", F.lit(True).alias("asks"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(across - 1).cast("long"))).alias("column"),
        F.pmod(deal, F.lit(down)).alias("row"),
    )

    def search(cell: pa.Table) -> pa.Table:
        ids, asks = cell.column("id").to_numpy(), cell.column("asks").to_numpy()
        values = matrix(cell.column("vector"), components)
        best = best_products(values[asks], ids[asks], values[~asks], ids[~asks], k)
        query, ids, score = zip(*best) if best else ((), (), ())
        return pa.table(
            {"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(ids, pa.int64()), "score": pa.array(score, pa.int64())}
        )

    found = candidates.union(queries.select(candidates.columns)).groupBy("row", "column")
    found = found.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
