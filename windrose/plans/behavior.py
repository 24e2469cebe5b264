"""Jobs over the shop behaviour log (``user_behavior``).

Each job takes ``(spark, data_dir)`` and returns its result DataFrame. Reference
SQL beside a job states the same result in plain SQL over the raw tables; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrose.operators import behavior as ops
from windrose.operators import baskets, visits
from windrose.sources.tables import once_per_seq, read_table, task_count


def _tasks(spark: SparkSession, data_dir: str) -> int:
    return task_count(read_table(spark, data_dir, "user_behavior"))


def _views(spark: SparkSession, data_dir: str, tasks: int | None = None) -> DataFrame:
    # Only four columns reach the operators; the scan prunes the rest and the
    # behaviour filter is pushed into the Parquet reader.
    raw = read_table(spark, data_dir, "user_behavior").select("seq", "user_id", "item_id", "behavior", "ts")
    return ops.page_view_events(raw, tasks or _tasks(spark, data_dir))


def hot_items(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top five items by views in every 1 h window sliding by 5 min."""
    tasks = _tasks(spark, data_dir)
    return ops.hot_items(_views(spark, data_dir, tasks), n=n, tasks=tasks)


def hot_items_sql(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """``hot_items`` stated as one SQL statement over a temporary view of the log."""
    tasks = _tasks(spark, data_dir)
    _views(spark, data_dir, tasks).createOrReplaceTempView("behavior_views")
    return spark.sql(
        f"""
        WITH views AS (
          SELECT /*+ REPARTITION({tasks}, item_id, pane) */ item_id, window(ts, '5 minutes').end AS pane
          FROM behavior_views
        ),
        panes AS (SELECT item_id, pane, count(*) AS views FROM views GROUP BY item_id, pane),
        -- The windows of a pane end in one hour or two. A task gets all items of a few hours.
        dealt AS (
          SELECT /*+ REPARTITION_BY_RANGE({tasks}, hour, item_id) */ hour, item_id, pane, views
          FROM panes LATERAL VIEW explode(sequence(
            timestamp_seconds(unix_seconds(pane) - pmod(unix_seconds(pane), 3600)), pane + INTERVAL 55 MINUTES, INTERVAL 1 HOUR
          )) AS hour
        ),
        counts AS (
          SELECT hour, window_end, item_id, sum(views) AS cnt
          FROM dealt LATERAL VIEW explode(sequence(
            greatest(pane, hour), least(pane, hour) + INTERVAL 55 MINUTES, INTERVAL 5 MINUTES
          )) AS window_end
          GROUP BY hour, window_end, item_id
        )
        SELECT window_end, rank, item_id, cnt FROM (
          SELECT *, ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank
          FROM counts
        ) WHERE rank <= {int(n)}
        """
    )


def shop_visits(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """Visits of each user, cut where more than half an hour passes without an event."""
    events = read_table(spark, data_dir, "user_behavior")
    tasks = task_count(events)
    return visits.shop_visits(once_per_seq(events, tasks), gap, tasks)


SHOP_VISITS_SQL = """
WITH l AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > 1800, true) AS f FROM (SELECT DISTINCT * FROM user_behavior)
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
),
v AS (SELECT *, sum(f::INT) OVER (PARTITION BY user_id ORDER BY ts, seq) AS v FROM l)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS start_ts, make_timestamp(max(ts) * 1000000) AS end_ts, count(*) AS events,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
       count(*) FILTER (behavior = 'buy') AS purchases, count(DISTINCT item_id) FILTER (behavior = 'pv') AS items
FROM v GROUP BY user_id, v
"""


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, the ten others that most users bought within an hour of it."""
    # Rows that arrived twice add no user.
    return baskets.bought_together(read_table(spark, data_dir, "user_behavior"))


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id, ts FROM user_behavior WHERE behavior = 'buy'),
p AS (
  SELECT x.item_id, y.item_id AS other_item, count(DISTINCT x.user_id) AS buyers
  FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id AND abs(x.ts - y.ts) <= 3600 GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, other_item) AS INTEGER) AS rank, other_item, buyers
FROM p QUALIFY rank <= 10
"""


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per item in every 1 h window sliding by 5 min."""
    tasks = _tasks(spark, data_dir)
    return ops.item_view_counts(_views(spark, data_dir, tasks), tasks=tasks)


def render_top_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One printable block per window of the hot-items ranking."""
    return ops.top_report(hot_items(spark, data_dir))


def page_views_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per tumbling hour."""
    return ops.page_views(_views(spark, data_dir))


def page_views_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per hour, counted under ten salt keys first."""
    return ops.page_views_salted(_views(spark, data_dir))


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct viewing users per hour."""
    return ops.unique_visitors(_views(spark, data_dir))


def unique_visitors_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bitmap offsets of viewing users per hour."""
    return ops.unique_visitors_bitmap(_views(spark, data_dir))


def running_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running bitmap visitor count inside each hour."""
    return ops.running_visitors(_views(spark, data_dir))


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of viewing users per hour."""
    return ops.approx_unique_visitors(_views(spark, data_dir))


# Reference SQL (DuckDB dialect) over the raw tables, registered under their names.
_VIEWS_SQL = """
views AS (
  SELECT DISTINCT seq, user_id, item_id, ts FROM user_behavior WHERE behavior = 'pv'
)"""

ITEM_VIEW_COUNTS_SQL = f"""
WITH {_VIEWS_SQL},
fanned AS (
  SELECT item_id, (floor(ts / 300) + 1 + i) * 300 AS end_s
  FROM views CROSS JOIN range(0, 12) AS r(i)
)
SELECT item_id, make_timestamp(CAST(end_s AS BIGINT) * 1000000) AS window_end, count(*) AS cnt
FROM fanned GROUP BY item_id, end_s
"""

HOT_ITEMS_SQL = f"""
WITH counts AS ({ITEM_VIEW_COUNTS_SQL})
SELECT window_end, CAST(rank AS INTEGER) AS rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank
  FROM counts
) WHERE rank <= 5
"""

PAGE_VIEWS_HOURLY_SQL = f"""
WITH {_VIEWS_SQL}
SELECT make_timestamp(CAST((floor(ts / 3600) + 1) * 3600 AS BIGINT) * 1000000) AS window_end,
       count(*) AS cnt
FROM views GROUP BY 1
"""

UNIQUE_VISITORS_SQL = f"""
WITH {_VIEWS_SQL}
SELECT make_timestamp(CAST((floor(ts / 3600) + 1) * 3600 AS BIGINT) * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM views GROUP BY 1
"""

_OFFSETS_SQL = """
offsets AS (
  SELECT seq, ts, user_id,
         list_reduce(list_prepend(0, list_transform(string_split(CAST(user_id AS VARCHAR), ''),
                                                    lambda c: CAST(ascii(c) AS BIGINT))),
                     lambda h, c: (h * 61 + c) % 536870912) AS bit_offset
  FROM views
)"""

UNIQUE_VISITORS_BITMAP_SQL = f"""
WITH {_VIEWS_SQL}, {_OFFSETS_SQL}
SELECT make_timestamp(CAST((floor(ts / 3600) + 1) * 3600 AS BIGINT) * 1000000) AS window_end,
       count(DISTINCT bit_offset) AS uv
FROM offsets GROUP BY 1
"""

RUNNING_VISITORS_SQL = f"""
WITH {_VIEWS_SQL}, {_OFFSETS_SQL},
firsts AS (
  SELECT floor(ts / 3600) AS b, bit_offset, min(ts) AS ts, min(CAST(ts AS HUGEINT) * 10000000000 + seq) AS k
  FROM offsets GROUP BY 1, 2
)
SELECT make_timestamp(CAST((b + 1) * 3600 AS BIGINT) * 1000000) AS window_end,
       make_timestamp(CAST(ts AS BIGINT) * 1000000) AS ts,
       row_number() OVER (PARTITION BY b ORDER BY k) AS uv
FROM firsts
"""
