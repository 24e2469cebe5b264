"""Every job that has reference SQL must return exactly what the SQL returns."""

from __future__ import annotations

import pytest

from tests.helpers import duck, rows_of, sql_rows
from windrose.plans import behavior, marketing, risk, traffic, trades

CASES = [
    (behavior.hot_items, behavior.HOT_ITEMS_SQL),
    (behavior.hot_items_sql, behavior.HOT_ITEMS_SQL),
    (behavior.item_view_counts, behavior.ITEM_VIEW_COUNTS_SQL),
    (behavior.bought_together, behavior.BOUGHT_TOGETHER_SQL),
    (behavior.shop_visits, behavior.SHOP_VISITS_SQL),
    (behavior.page_views_hourly, behavior.PAGE_VIEWS_HOURLY_SQL),
    (behavior.page_views_salted, behavior.PAGE_VIEWS_HOURLY_SQL),
    (behavior.unique_visitors, behavior.UNIQUE_VISITORS_SQL),
    (behavior.unique_visitors_bitmap, behavior.UNIQUE_VISITORS_BITMAP_SQL),
    (behavior.running_visitors, behavior.RUNNING_VISITORS_SQL),
    (traffic.parse_access_log, traffic.PARSE_ACCESS_LOG_SQL),
    (traffic.page_counts, traffic.PAGE_COUNTS_SQL),
    (traffic.hot_pages, traffic.HOT_PAGES_SQL),
    (traffic.late_events, traffic.LATE_EVENTS_SQL),
    (marketing.channel_counts, marketing.CHANNEL_COUNTS_SQL),
    (marketing.marketing_totals, marketing.MARKETING_TOTALS_SQL),
    (marketing.install_funnel, marketing.INSTALL_FUNNEL_SQL),
    (marketing.cap_clicks, marketing.CAP_CLICKS_SQL),
    (marketing.blacklist_warnings, marketing.BLACKLIST_WARNINGS_SQL),
    (marketing.province_clicks, marketing.PROVINCE_CLICKS_SQL),
    (risk.login_fail_pairs, risk.LOGIN_FAIL_PAIRS_SQL),
    (risk.consecutive_failures, risk.CONSECUTIVE_FAILURES_SQL),
    (risk.match_sequence, risk.MATCH_SEQUENCE_SQL),
    (risk.order_timeouts, risk.ORDER_TIMEOUTS_SQL),
    (risk.order_status, risk.ORDER_STATUS_SQL),
    (risk.match_payments, risk.MATCH_PAYMENTS_SQL),
    (risk.reconcile_payments, risk.RECONCILE_PAYMENTS_SQL),
    (trades.classify_market, trades.CLASSIFY_MARKET_SQL),
    (trades.split_by_market_class, trades.SPLIT_BY_MARKET_CLASS_SQL),
    (trades.normalize_trades, trades.NORMALIZE_TRADES_SQL),
    (trades.trade_notional, trades.TRADE_NOTIONAL_SQL),
    (trades.audit_fills, trades.AUDIT_FILLS_SQL),
    (trades.account_positions, trades.ACCOUNT_POSITIONS_SQL),
    (trades.trade_candles, trades.TRADE_CANDLES_SQL),
    (trades.trade_stats, trades.TRADE_STATS_SQL),
    (trades.account_trade_stats, trades.ACCOUNT_TRADE_STATS_SQL),
    (trades.trade_quantity, trades.TRADE_QUANTITY_SQL),
    (trades.trade_window_totals, trades.TRADE_WINDOW_TOTALS_SQL),
    (trades.assign_shard, trades.ASSIGN_SHARD_SQL),
    (trades.duplicate_keys, trades.DUPLICATE_KEYS_SQL),
    (trades.dedupe_by_key, trades.DEDUPE_BY_KEY_SQL),
    (trades.backfill_trade_type, trades.BACKFILL_TRADE_TYPE_SQL),
    (trades.audit_trade_type, trades.AUDIT_TRADE_TYPE_SQL),
    (trades.strip_annotations, trades.STRIP_ANNOTATIONS_SQL),
    (trades.sort_trades, trades.SORT_TRADES_SQL),
    (trades.sort_blocks, trades.SORT_BLOCKS_SQL),
    (trades.order_violations, trades.ORDER_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql(spark, sf01, job, sql):
    df = job(spark, sf01)
    cols, want = sql_rows(duck(sf01), sql)
    assert df.columns == cols
    got = rows_of(df)
    assert got == want
    assert len(got) > 0
