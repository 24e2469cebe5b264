"""Web server logs: parsing, page request counts, hot pages and late requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrose.functions.timecols import bucket_of, duration_micros
from windrose.operators.ranking import top_n
from windrose.operators.sequence import running_max_before
from windrose.operators.windows import sliding_counts

ACCESS_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"
# Static resources that do not count as page requests (case-sensitive suffixes).
STATIC_SUFFIXES = (".css", ".js", ".png", ".ico")


def access_time(text: F.Column) -> F.Column:
    """The time of a log line, or null if it is not one."""
    # The zone is part of the text that is parsed, so the session's does not matter.
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{ACCESS_TIME_FORMAT} Z"))


def _access_fields(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), " ", -1)
    return lines.select(
        "seq",
        "line",
        F.size(parts).alias("_n"),
        F.get(parts, 0).alias("ip"),
        F.get(parts, 1).alias("user_id"),
        access_time(F.get(parts, 3)).alias("ts"),
        F.get(parts, 5).alias("method"),
        F.get(parts, 6).alias("url"),
    )


def _parses() -> F.Column:
    return (F.col("_n") >= 7) & F.col("ts").isNotNull()


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Split raw lines at single spaces; keep fields 0, 1, 3, 5 and 6.

    Output: seq, ip, user_id, ts, method, url, for lines with at least seven
    fields whose field 3 is a ``dd/MM/yyyy:HH:mm:ss`` time (UTC).
    """
    f = _access_fields(lines.where(F.col("line").isNotNull()))
    return f.where(_parses()).select("seq", "ip", "user_id", "ts", "method", "url")


def access_log_rejects(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, with their raw text: seq, line, reason."""
    f = _access_fields(lines)
    bad = f.where(~F.coalesce(_parses(), F.lit(False)))
    reason = (
        F.when(F.col("line").isNull() | (F.col("line") == ""), F.lit("empty line"))
        .when(F.col("_n") < 7, F.lit("too few fields"))
        .otherwise(F.lit("bad time"))
    )
    return bad.select("seq", "line", reason.alias("reason"))


def filter_page_requests(requests: DataFrame) -> DataFrame:
    """Keep ``GET`` requests whose url does not end in a static-file suffix."""
    static = None
    for suffix in STATIC_SUFFIXES:
        cond = F.col("url").endswith(suffix)
        static = cond if static is None else static | cond
    return requests.where((F.col("method") == "GET") & ~F.coalesce(static, F.lit(False)))


def page_counts(pages: DataFrame, size: str = "10 minutes", slide: str = "5 seconds") -> DataFrame:
    """Requests per url in every sliding window: url, window_end, cnt."""
    return sliding_counts(pages, size, slide, keys=["url"]).select("url", "window_end", "cnt")


def with_arrival_watermark(parsed: DataFrame, out: str = "_wm") -> DataFrame:
    """Add the largest ``ts`` among parsed lines that arrived earlier (smaller seq)."""
    return running_max_before(parsed, "seq", "ts", out)


def late_and_counted(
    parsed: DataFrame,
    size: str = "10 minutes",
    slide: str = "5 seconds",
    delay: str = "1 second",
    lateness: str = "1 minute",
) -> DataFrame:
    """Counted requests with ``_first_end``: the first window end (in panes) that still
    accepts them, given the arrival watermark minus ``delay + lateness``.

    A window ending at ``e`` accepts a request unless an earlier line has
    ``ts >= e + delay + lateness``; windows close 1 ms before their end, hence
    ``e - 1 ms + delay + lateness <= watermark`` means closed for good.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    allow_us = duration_micros(delay) + duration_micros(lateness)
    k = size_us // slide_us
    stamped = with_arrival_watermark(parsed)
    pages = filter_page_requests(stamped)
    pane = bucket_of("ts", slide_us)
    wm = F.unix_micros("_wm")
    # Smallest end pane e with e*slide > wm - allow, i.e. e*slide + allow > wm.
    limit = wm - F.lit(allow_us)
    first_ok = ((limit - F.pmod(limit, F.lit(slide_us))) / F.lit(slide_us)).cast("long") + 1
    first_end = F.when(F.col("_wm").isNull(), pane + 1).otherwise(F.greatest(pane + 1, first_ok))
    return pages.select("*", pane.alias("_pane"), first_end.alias("_first_end"), (pane + F.lit(k)).alias("_last_end"))


def hot_page_counts(parsed: DataFrame, size: str = "10 minutes", slide: str = "5 seconds") -> DataFrame:
    """Per-window url counts over the windows that each request was on time for."""
    slide_us = duration_micros(slide)
    marked = late_and_counted(parsed, size, slide)
    on_time = marked.where(F.col("_first_end") <= F.col("_last_end"))
    grouped = on_time.groupBy("url", "_first_end", "_last_end").agg(F.count(F.lit(1)).alias("_c"))
    fanned = grouped.select(
        "url", F.explode(F.sequence("_first_end", "_last_end")).alias("_end"), "_c"
    )
    counts = fanned.groupBy("url", "_end").agg(F.sum("_c").alias("cnt"))
    return counts.select(
        "url", F.timestamp_micros(F.col("_end") * F.lit(slide_us)).alias("window_end"), "cnt"
    )


def hot_pages(parsed: DataFrame, n: int = 3, size: str = "10 minutes", slide: str = "5 seconds") -> DataFrame:
    """Top ``n`` urls per sliding window, with late requests left out: window_end, rank, url, cnt."""
    counts = hot_page_counts(parsed, size, slide)
    ranked = top_n(counts, ["window_end"], [F.desc("cnt"), F.asc("url")], n)
    return ranked.select("window_end", "rank", "url", "cnt")


def late_events(parsed: DataFrame, size: str = "10 minutes", slide: str = "5 seconds") -> DataFrame:
    """Counted requests too late for every window they belong to."""
    marked = late_and_counted(parsed, size, slide)
    return marked.where(F.col("_first_end") > F.col("_last_end")).select(
        "seq", "ip", "user_id", "ts", "method", "url"
    )
