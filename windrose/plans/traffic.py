"""Jobs over raw web server lines (``access_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrose.operators import traffic as ops
from windrose.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log").dropDuplicates(["seq"])


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_access_log(_lines(spark, data_dir))


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests from raw lines; lines that do not parse are left to ``access_log_rejects``."""
    return _parsed(spark, data_dir)


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of the access log: raw lines that do not parse, with a reason."""
    return ops.access_log_rejects(_lines(spark, data_dir))


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page requests per url in every 10 min window sliding by 5 s."""
    return ops.page_counts(ops.filter_page_requests(_parsed(spark, data_dir)))


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three pages per sliding window, late requests left out."""
    return ops.hot_pages(_parsed(spark, data_dir))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of ``hot_pages``: requests too late for all of their windows."""
    return ops.late_events(_parsed(spark, data_dir))


_PARSED_SQL = """
lines AS (SELECT DISTINCT seq, line FROM access_log),
split AS (SELECT seq, string_split(line, ' ') AS f FROM lines),
parsed AS (
  SELECT seq, f[1] AS ip, f[2] AS user_id,
         try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS ts, f[6] AS method, f[7] AS url
  FROM split WHERE len(f) >= 7 AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
),
pages AS (
  SELECT * FROM parsed
  WHERE method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js')
                                OR suffix(url, '.png') OR suffix(url, '.ico'))
)"""

PARSE_ACCESS_LOG_SQL = f"WITH {_PARSED_SQL} SELECT * FROM parsed"

PAGE_COUNTS_SQL = f"""
WITH {_PARSED_SQL},
fanned AS (
  SELECT url, floor(epoch(ts) / 5) + 1 + i AS e FROM pages CROSS JOIN range(0, 120) AS r(i)
)
SELECT url, make_timestamp(CAST(e * 5 AS BIGINT) * 1000000) AS window_end, count(*) AS cnt
FROM fanned GROUP BY url, e
"""

_STAMPED_SQL = f"""
{_PARSED_SQL},
stamped AS (
  SELECT p.*, max(epoch(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM parsed p
),
counted AS (
  SELECT * FROM stamped
  WHERE method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js')
                                OR suffix(url, '.png') OR suffix(url, '.ico'))
)"""

HOT_PAGES_SQL = f"""
WITH {_STAMPED_SQL},
fanned AS (
  SELECT url, (floor(epoch(ts) / 5) + 1 + i) * 5 AS e, wm
  FROM counted CROSS JOIN range(0, 120) AS r(i)
),
counts AS (
  SELECT url, e, count(*) AS cnt FROM fanned WHERE wm IS NULL OR wm < e + 61 GROUP BY url, e
)
SELECT make_timestamp(CAST(e AS BIGINT) * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, url, cnt
FROM (SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, url) AS rank FROM counts)
WHERE rank <= 3
"""

LATE_EVENTS_SQL = f"""
WITH {_STAMPED_SQL}
SELECT seq, ip, user_id, ts, method, url FROM counted
WHERE wm >= floor(epoch(ts) / 5) * 5 + 600 + 61
"""
