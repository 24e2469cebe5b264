"""Boundary cases of the ordered-pattern operators on small hand-built rows."""

from __future__ import annotations

import random

from pyspark.sql import Row

from windrose.operators import logins, marketing, traffic

LOGIN = "seq long, user_id long, ip string, login_state string, ts long"


def _logins(spark, rows):
    return spark.createDataFrame([Row(seq=i, user_id=u, ip="10.0.0.1", login_state=s, ts=t)
                                  for i, (u, s, t) in enumerate(rows)], LOGIN)


def test_fail_pairs_gap_of_two_warns_three_does_not(spark):
    df = _logins(spark, [(1, "fail", 100), (1, "fail", 102), (1, "fail", 105), (2, "fail", 10), (2, "FAIL", 11), (2, "fail", 12)])
    got = sorted((r.user_id, r.first_ts.timestamp(), r.last_ts.timestamp()) for r in logins.login_fail_pairs(df).collect())
    assert got == [(1, 100, 102)]


def test_consecutive_failures_span_of_five_does_not_match(spark):
    df = _logins(spark, [(1, "fail", 0), (1, "fail", 2), (1, "fail", 5), (2, "fail", 0), (2, "fail", 1), (2, "fail", 2), (2, "fail", 3)])
    got = sorted((r.user_id, r.first_ts.timestamp()) for r in logins.consecutive_failures(df).collect())
    # four close failures give two overlapping matches
    assert got == [(2, 0), (2, 1)]


def test_success_breaks_a_run(spark):
    df = _logins(spark, [(1, "fail", 0), (1, "success", 1), (1, "fail", 2), (1, "fail", 3)])
    assert logins.consecutive_failures(df).count() == 0


def _bursts_brute_force(rows, n=2, within=2):
    out = []
    by_user = {}
    for seq, (u, s, t) in enumerate(rows):
        by_user.setdefault(u, []).append((t, seq, s == "fail"))
    for u, evs in by_user.items():
        evs.sort()
        open_ts = last = None
        cnt = 0
        for t, _, f in evs:
            if open_ts is not None and t > open_ts + within:
                if cnt >= n:
                    out.append((u, open_ts, last, cnt))
                open_ts = None
            if f:
                if open_ts is None:
                    open_ts, last, cnt = t, t, 1
                else:
                    last, cnt = t, cnt + 1
            elif open_ts is not None:
                open_ts = None
        if open_ts is not None and cnt >= n:
            out.append((u, open_ts, last, cnt))
    return sorted(out)


def test_login_fail_bursts_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for u in range(5):
        t = 0
        for _ in range(60):
            t += rnd.choice([0, 0, 1, 1, 2, 3, 5])
            rows.append((u, rnd.choice(["fail", "fail", "fail", "success", "FAIL", None]), t))
    df = _logins(spark, rows)
    got = sorted((r.user_id, int(r.first_ts.timestamp()), int(r.last_ts.timestamp()), r.cnt)
                 for r in logins.login_fail_bursts(df).collect())
    assert got == _bursts_brute_force(rows)
    assert got, "the random rows should raise some warnings"


def test_many_failures_in_one_second_are_one_burst(spark):
    rows = [(1, "fail", 50)] * 500 + [(1, "fail", 53), (1, "fail", 55), (1, "success", 56)]
    # A success within the period cancels it, also for attempts without a user.
    rows += [(None, "fail", 1), (None, "fail", 1), (None, "success", 2)]
    got = sorted((int(r.first_ts.timestamp()), r.cnt) for r in logins.login_fail_bursts(_logins(spark, rows)).collect())
    assert got == [(50, 500), (53, 2)]


ORDER = "seq long, order_id long, event_type string, tx_id string, ts long"


def test_click_cap_at_100_and_101(spark):
    rows = [Row(seq=i, user_id=1, ad_id=1, province="P", city=None, ts=1_700_000_000 + i) for i in range(101)]
    rows += [Row(seq=200 + i, user_id=2, ad_id=1, province="P", city=None, ts=1_700_000_000 + i) for i in range(100)]
    df = spark.createDataFrame(rows, "seq long, user_id long, ad_id long, province string, city string, ts long")
    assert marketing.cap_clicks(df).count() == 200
    warn = marketing.blacklist_warnings(df).collect()
    assert [(w.user_id, w.msg) for w in warn] == [(1, "click over 100times.")]


def test_click_day_changes_at_16_utc(spark):
    # 15:59:59 and 16:00:00 UTC fall on different days at UTC+8.
    base = 1_700_000_000 - (1_700_000_000 % 86400) + 16 * 3600
    rows = [Row(seq=i, user_id=1, ad_id=1, province="P", city="C", ts=base - 1 if i < 100 else base) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, user_id long, ad_id long, province string, city string, ts long")
    assert marketing.cap_clicks(df).count() == 200


def test_page_request_filter(spark):
    urls = ["/a.js", "/a.js?v=1", "/a.JS", "/a.jpg", "/b.css", "/c"]
    rows = [Row(seq=i, line=f"1.1.1.1 - - 02/03/2026:00:00:0{i} +0000 GET {u}") for i, u in enumerate(urls)]
    rows.append(Row(seq=9, line="1.1.1.1 - - 02/03/2026:00:00:09 +0000 POST /c"))
    rows.append(Row(seq=10, line=""))
    rows.append(Row(seq=11, line="1.1.1.1 - - 02-03/2026x00:00:09 +0000 GET /c"))
    lines = spark.createDataFrame(rows, "seq long, line string")
    parsed = traffic.parse_access_log(lines)
    assert parsed.count() == 7
    kept = sorted(r.url for r in traffic.filter_page_requests(parsed).collect())
    assert kept == ["/a.JS", "/a.jpg", "/a.js?v=1", "/c"]
    assert traffic.access_log_rejects(lines).count() == 2
