"""Shop behaviour log: item views, hot items, page views and unique visitors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrose.functions.bitmap import BITMAP_BITS, bitmap_offset
from windrose.functions.timecols import bucket_end, bucket_of, duration_micros, epoch_to_ts, utc_text
from windrose.operators.ranking import top_n
from windrose.operators.sequence import number_within
from windrose.operators.windows import sliding_counts, tumbling_counts
from windrose.sources.tables import once_per_seq


def filter_behavior(df: DataFrame, keep: str | None = None, drop: str | None = None) -> DataFrame:
    """Keep rows whose ``behavior`` is exactly ``keep``, or drop those exactly ``drop``.

    The test is case- and space-sensitive. Dropping keeps rows with a null behaviour.
    """
    if keep is not None:
        df = df.where(F.col("behavior") == F.lit(keep))
    if drop is not None:
        df = df.where(~F.col("behavior").eqNullSafe(F.lit(drop)))
    return df


def page_view_events(behavior: DataFrame, tasks: int | None = None) -> DataFrame:
    """Views (behaviour exactly 'pv') with ``ts`` as a timestamp; one row per arrival."""
    views = filter_behavior(behavior, keep="pv")
    return once_per_seq(views, tasks).withColumn("ts", epoch_to_ts("ts", "s"))


def item_view_counts(
    views: DataFrame, size: str = "1 hour", slide: str = "5 minutes", tasks: int | None = None
) -> DataFrame:
    """Views per item in every sliding window: item_id, window_end, cnt."""
    return sliding_counts(views, size, slide, keys=["item_id"], tasks=tasks).select("item_id", "window_end", "cnt")


def hot_items(
    views: DataFrame, n: int = 5, size: str = "1 hour", slide: str = "5 minutes", tasks: int | None = None
) -> DataFrame:
    """The ``n`` most viewed items of each sliding window: window_end, rank, item_id, cnt.

    Ties on the count are broken by ascending item id.
    """
    counts = item_view_counts(views, size, slide, tasks)
    ranked = top_n(counts, ["window_end"], [F.desc("cnt"), F.asc("item_id")], n)
    return ranked.select("window_end", "rank", "item_id", "cnt")


def page_views(views: DataFrame, size: str = "1 hour") -> DataFrame:
    """Views per tumbling window: window_end, cnt."""
    return tumbling_counts(views, size).select("window_end", "cnt")


def page_views_salted(
    views: DataFrame, size: str = "1 hour", salts: int = 10, salt_on: str = "seq"
) -> DataFrame:
    """Same result as ``page_views``, counted in two phases under ``salts`` keys.

    The salt is a hash of ``salt_on`` (deterministic, so a retried task gives
    the same split); the first phase spreads one hot window over ``salts``
    reducers, the second adds the partial counts per window.
    """
    size_us = duration_micros(size)
    salted = views.select(
        bucket_of("ts", size_us).alias("_b"),
        F.pmod(F.xxhash64(F.col(salt_on)), F.lit(salts)).alias("_salt"),
    )
    partial = salted.groupBy("_b", "_salt").agg(F.count(F.lit(1)).alias("_c"))
    total = partial.groupBy("_b").agg(F.sum("_c").alias("cnt"))
    return total.select(bucket_end(F.col("_b"), size_us).alias("window_end"), "cnt")


def unique_visitors(views: DataFrame, size: str = "1 hour") -> DataFrame:
    """Exact distinct viewing users per tumbling window: window_end, uv.

    Planned as a distinct on (window, user) followed by a count per window, both
    with partial aggregation, so no task holds a window's set of users.
    """
    size_us = duration_micros(size)
    pairs = views.select(bucket_of("ts", size_us).alias("_b"), "user_id").distinct()
    counted = pairs.groupBy("_b").agg(F.count(F.lit(1)).alias("uv"))
    return counted.select(bucket_end(F.col("_b"), size_us).alias("window_end"), "uv")


def approx_unique_visitors(views: DataFrame, size: str = "1 hour", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct viewing users per window: window_end, uv_estimate.

    State per window is fixed by ``rsd`` and does not grow with the users.
    """
    size_us = duration_micros(size)
    est = views.groupBy(bucket_of("ts", size_us).alias("_b")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("uv_estimate")
    )
    return est.select(bucket_end(F.col("_b"), size_us).alias("window_end"), "uv_estimate")


def with_offsets(views: DataFrame, bits: int = BITMAP_BITS) -> DataFrame:
    return views.withColumn("offset", bitmap_offset("user_id", bits))


def unique_visitors_bitmap(views: DataFrame, size: str = "1 hour", bits: int = BITMAP_BITS) -> DataFrame:
    """Visitors per window as a one-hash bitmap counts them: distinct offsets, window_end, uv."""
    size_us = duration_micros(size)
    pairs = with_offsets(views, bits).select(bucket_of("ts", size_us).alias("_b"), "offset").distinct()
    counted = pairs.groupBy("_b").agg(F.count(F.lit(1)).alias("uv"))
    return counted.select(bucket_end(F.col("_b"), size_us).alias("window_end"), "uv")


def running_visitors(views: DataFrame, size: str = "1 hour", bits: int = BITMAP_BITS) -> DataFrame:
    """A row each time a view sets a new bitmap offset in its window: window_end, ts, uv.

    The first view of each (window, offset) in (ts, seq) order is found with a
    partial aggregate; those first sightings are then numbered per window with
    the skew-safe ``number_within`` (a busy hour is split over many tasks).
    """
    size_us = duration_micros(size)
    firsts = (
        with_offsets(views, bits)
        .groupBy(bucket_of("ts", size_us).alias("_b"), "offset")
        .agg(F.min(F.struct("ts", "seq")).alias("_first"))
        .select("_b", F.col("_first.ts").alias("ts"), F.col("_first.seq").alias("seq"))
    )
    numbered = number_within(firsts, ["_b"], ["ts", "seq"], out="uv")
    return numbered.select(
        bucket_end(F.col("_b"), size_us).alias("window_end"), "ts", F.col("uv").cast("long").alias("uv")
    )


def top_report(ranked: DataFrame, item_col: str = "item_id") -> DataFrame:
    """One printable text block per window of a top-n ranking: window_end, report.

    The block is a rule of 35 '=', the window end minus 1 ms, one line per rank,
    a rule of 31 '=' and an empty line; every line ends in a line feed.
    """
    line: Column = F.format_string(
        "NO %d: 商品ID = %d 热门度 = %d", F.col("rank"), F.col(item_col), F.col("cnt")
    )
    per_window = ranked.groupBy("window_end").agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank"), line.alias("text")))).alias("_lines")
    )
    shown_end = utc_text(F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND"), "yyyy-MM-dd HH:mm:ss.SSS")
    body = F.array_join(F.transform("_lines", lambda x: x["text"]), "\n")
    report = F.concat(
        F.lit("=" * 35 + "\n"),
        F.lit("窗口结束时间："),
        shown_end,
        F.lit("\n"),
        body,
        F.lit("\n" + "=" * 31 + "\n\n"),
    )
    return per_window.select("window_end", report.alias("report"))
