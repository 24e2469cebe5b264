"""Jobs over login attempts, order events and payment receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrose.operators import logins, orders, payments
from windrose.sources.tables import read_events


def _logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir, "login_events")


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir, "order_events")


def _pays(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.filter_payments(_orders(spark, data_dir))


def _receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir, "receipts")


def login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two adjacent failed logins of a user at most 2 s apart."""
    return logins.login_fail_pairs(_logins(spark, data_dir))


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed logins counted over 2 s periods, warning at two or more."""
    return logins.login_fail_bursts(_logins(spark, data_dir))


def consecutive_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three adjacent failed logins spanning less than 5 s."""
    return logins.consecutive_failures(_logins(spark, data_dir))


def match_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three adjacent failed logins spanning less than 3 s, one time per step."""
    return logins.match_sequence(_logins(spark, data_dir))


def order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order creation matched to the next payment, with 15 min timeouts."""
    return orders.order_timeouts(_orders(spark, data_dir))


def order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final payment outcome per order."""
    return orders.order_status(_orders(spark, data_dir))


def settle_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders from creation through payment to the provider's receipt."""
    return orders.settle_orders(_orders(spark, data_dir), _receipts(spark, data_dir))


def match_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments paired with receipts from 3 s before to 5 s after."""
    return payments.match_payments(_pays(spark, data_dir), _receipts(spark, data_dir))


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one reconciliation of payments and receipts."""
    return payments.reconcile_payments(_pays(spark, data_dir), _receipts(spark, data_dir))


_LOGINS_SQL = """
l AS (
  SELECT DISTINCT seq, user_id, ip, login_state, ts FROM login_events
),
o AS (
  SELECT user_id, ts, seq, coalesce(login_state = 'fail', false) AS f,
         lag(ts, 1) OVER w AS ts1, lag(ts, 2) OVER w AS ts2,
         lag(coalesce(login_state = 'fail', false), 1) OVER w AS f1,
         lag(coalesce(login_state = 'fail', false), 2) OVER w AS f2
  FROM l WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
)"""

LOGIN_FAIL_PAIRS_SQL = f"""
WITH {_LOGINS_SQL}
SELECT user_id, make_timestamp(ts1 * 1000000) AS first_ts, make_timestamp(ts * 1000000) AS last_ts,
       'login fail 2 times in 2s' AS msg
FROM o WHERE f AND f1 AND ts - ts1 <= 2
"""

CONSECUTIVE_FAILURES_SQL = f"""
WITH {_LOGINS_SQL}
SELECT user_id, make_timestamp(ts2 * 1000000) AS first_ts, make_timestamp(ts * 1000000) AS last_ts,
       'login fail 3 times' AS msg
FROM o WHERE f AND f1 AND f2 AND ts - ts2 < 5
"""

MATCH_SEQUENCE_SQL = f"""
WITH {_LOGINS_SQL}
SELECT user_id, make_timestamp(ts2 * 1000000) AS t1, make_timestamp(ts1 * 1000000) AS t2,
       make_timestamp(ts * 1000000) AS t3
FROM o WHERE f AND f1 AND f2 AND ts - ts2 < 3
"""

_ORDERS_SQL = """
e AS (
  SELECT DISTINCT seq, order_id, event_type, ts FROM order_events WHERE event_type IN ('create', 'pay')
)"""

ORDER_TIMEOUTS_SQL = f"""
WITH {_ORDERS_SQL},
m AS (
  SELECT e.*, (SELECT min(p.ts) FROM e p
               WHERE p.order_id = e.order_id AND p.event_type = 'pay'
                 AND (p.ts > e.ts OR (p.ts = e.ts))) AS next_pay
  FROM e WHERE event_type = 'create'
)
SELECT order_id, make_timestamp(ts * 1000000) AS create_ts,
       CASE WHEN next_pay < ts + 900 THEN 'payed' ELSE 'timeout ' || CAST((ts + 900) * 1000 AS VARCHAR) END AS status
FROM m
"""

ORDER_STATUS_SQL = f"""
WITH {_ORDERS_SQL},
s AS (
  SELECT *, coalesce(sum(CASE WHEN event_type = 'pay' THEN 1 ELSE 0 END) OVER (
           PARTITION BY order_id ORDER BY ts, CASE WHEN event_type = 'pay' THEN 1 ELSE 0 END, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
  FROM e
),
g AS (
  SELECT order_id, seg, min(CASE WHEN event_type = 'create' THEN ts END) AS c,
         max(CASE WHEN event_type = 'pay' THEN ts END) AS p
  FROM s GROUP BY order_id, seg
)
SELECT order_id, make_timestamp(c * 1000000) AS create_ts, make_timestamp(p * 1000000) AS pay_ts,
       CASE WHEN c IS NULL THEN 'payed but not found created log'
            WHEN p IS NULL THEN 'timeout'
            WHEN p < c + 900 THEN 'payed successfully'
            ELSE 'payed but already timeout' END AS status
FROM g
"""

_PAYS_SQL = """
pays AS (SELECT DISTINCT seq, order_id, tx_id, ts FROM order_events WHERE tx_id <> ''),
recs AS (SELECT DISTINCT seq, tx_id, pay_channel, ts FROM receipts)"""

MATCH_PAYMENTS_SQL = f"""
WITH {_PAYS_SQL}
SELECT p.order_id, p.tx_id, make_timestamp(p.ts * 1000000) AS pay_ts,
       make_timestamp(r.ts * 1000000) AS receipt_ts, r.pay_channel
FROM pays p JOIN recs r ON p.tx_id = r.tx_id AND r.ts BETWEEN p.ts - 3 AND p.ts + 5
"""

RECONCILE_PAYMENTS_SQL = f"""
WITH {_PAYS_SQL},
p1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts, seq) AS n FROM pays) WHERE n = 1),
r1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts, seq) AS n FROM recs) WHERE n = 1),
j AS (
  SELECT p1.tx_id AS ptx, r1.tx_id AS rtx, p1.order_id, p1.ts AS pts, r1.ts AS rts, r1.pay_channel
  FROM p1 FULL OUTER JOIN r1 ON p1.tx_id = r1.tx_id AND r1.ts BETWEEN p1.ts - 3 AND p1.ts + 5
)
SELECT CASE WHEN ptx IS NOT NULL AND rtx IS NOT NULL THEN 'matched'
            WHEN ptx IS NOT NULL THEN 'unmatched-pays' ELSE 'unmatched-receipts' END AS status,
       coalesce(ptx, rtx) AS tx_id, order_id, make_timestamp(pts * 1000000) AS pay_ts,
       make_timestamp(rts * 1000000) AS receipt_ts, pay_channel
FROM j
"""
