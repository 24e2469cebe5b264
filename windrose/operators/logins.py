"""Login risk: repeated failures per user, as ordered-window patterns.

Rows of a user are taken in order of ``ts`` then ``seq``. Ordered lookups use
the range-partitioned helpers of ``operators.sequence``, so a user with a very
large share of all attempts is split over many tasks. A failure is a
``login_state`` of exactly 'fail'; anything else (including 'FAIL' and null)
breaks a run of failures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrose.operators.sequence import lag_within, running_sum_within

PAIR_MESSAGE = "login fail 2 times in 2s"
TRIPLE_MESSAGE = "login fail 3 times"


def is_failure(state: str = "login_state") -> Column:
    return F.coalesce(F.col(state) == F.lit("fail"), F.lit(False))


def login_fail_pairs(logins: DataFrame, within: int = 2) -> DataFrame:
    """Two adjacent failures at most ``within`` seconds apart (pairs overlap).

    Output: user_id, first_ts, last_ts, msg. The previous row of each user comes
    from the skew-safe ``lag_within``, so one very active user is split over tasks.
    """
    rows = logins.select("user_id", "ts", "seq", is_failure().alias("_f"))
    marked = lag_within(rows, ["user_id"], ["ts", "seq"], ["ts", "_f"], 1).select(
        "user_id", "ts", "_f", F.col("ts_lag1").alias("_pts"), F.col("_f_lag1").alias("_pf")
    )
    hits = marked.where(F.col("_f") & F.col("_pf") & (F.col("ts") - F.col("_pts") <= within))
    return hits.select(
        "user_id",
        F.timestamp_seconds("_pts").alias("first_ts"),
        F.timestamp_seconds("ts").alias("last_ts"),
        F.lit(PAIR_MESSAGE).alias("msg"),
    )


def match_sequence(
    events: DataFrame,
    key: str = "user_id",
    steps: Sequence[Column] | None = None,
    within: int = 3,
    order: Sequence[str] = ("ts", "seq"),
) -> DataFrame:
    """Runs of strictly adjacent rows per key where row i meets ``steps[i]`` and the
    last row is less than ``within`` seconds after the first (runs overlap).

    Output: key, t1 .. tk (timestamps of each step). The default is three failures.
    """
    if steps is None:
        steps = [is_failure()] * 3
    k = len(steps)
    cols = [F.col(key), *[F.col(c) for c in order if c != key]]
    for i, cond in enumerate(steps):
        cols.append(F.coalesce(cond, F.lit(False)).alias(f"_s{i}"))
    base = events.select(*cols)
    # At the row of the last step, look back k-1 rows for the earlier steps.
    lagged = lag_within(base, [key], list(order), ["ts", *[f"_s{i}" for i in range(k - 1)]], k - 1) if k > 1 else base

    def back(c: str, n: int) -> F.Column:
        return F.col(c) if n == 0 else F.col(f"{c}_lag{n}")

    looks = [back(f"_s{i}", k - 1 - i).alias(f"_m{i}") for i in range(k)]
    times = [back("ts", k - 1 - i).alias(f"_t{i}") for i in range(k)]
    marked = lagged.select(key, *looks, *times)
    ok = F.lit(True)
    for i in range(k):
        ok = ok & F.coalesce(F.col(f"_m{i}"), F.lit(False))
    ok = ok & (F.col(f"_t{k - 1}") - F.col("_t0") < within)
    return marked.where(ok).select(
        key, *[F.timestamp_seconds(f"_t{i}").alias(f"t{i + 1}") for i in range(k)]
    )


def consecutive_failures(logins: DataFrame, n: int = 3, within: int = 5) -> DataFrame:
    """``n`` adjacent failures spanning less than ``within`` seconds (matches overlap).

    Output: user_id, first_ts, last_ts, msg.
    """
    hits = match_sequence(logins, "user_id", [is_failure()] * n, within)
    return hits.select(
        "user_id",
        F.col("t1").alias("first_ts"),
        F.col(f"t{n}").alias("last_ts"),
        F.lit(TRIPLE_MESSAGE if n == 3 else f"login fail {n} times").alias("msg"),
    )


def login_fail_bursts(logins: DataFrame, n: int = 2, within: int = 2) -> DataFrame:
    """Failures counted over periods ``[first, first + within]`` (seconds).

    A failure with no open period opens one; a non-failure inside the period
    cancels it; at the end of the period ``n`` or more failures give a warning.

    A non-failure row, or a pause longer than a period, leaves no period open, so
    the runs of failures between them are independent. Failures are first counted
    per second, so a run takes one value for each second that it lasts, however
    many attempts are made. Output: user_id, first_ts, last_ts, cnt, msg.
    """
    rows = logins.select("user_id", "ts", "seq", is_failure().alias("_f"))
    rows = lag_within(rows, ["user_id"], ["ts", "seq"], ["ts"], 1)
    paused = F.coalesce(F.col("ts") - F.col("ts_lag1") > within, F.lit(False))
    marked = rows.select("user_id", "ts", "seq", "_f", (~F.col("_f") | paused).cast("int").alias("_brk"))
    runs = running_sum_within(marked, ["user_id"], ["ts", "seq"], "_brk", "_run")
    # The row that breaks a run already counts for the next one.
    run = F.col("_run") - F.when(F.col("_f"), 0).otherwise(1)
    seconds = runs.groupBy("user_id", run.alias("_run"), "_f", "ts").agg(F.count(F.lit(1)).alias("n"))
    folded = seconds.groupBy("user_id", "_run").agg(
        F.sort_array(F.collect_list(F.when(F.col("_f"), F.struct("ts", "n")))).alias("_rows"),
        F.min(F.when(~F.col("_f"), F.col("ts"))).alias("_break_ts"),
    ).where(F.size("_rows") > 0)
    init = F.struct(
        F.array().cast("array<struct<first:bigint,last:bigint,cnt:bigint>>").alias("out"),
        F.lit(None).cast("bigint").alias("open"),
        F.lit(None).cast("bigint").alias("last"),
        F.lit(0).cast("bigint").alias("cnt"),
    )

    def step(acc: Column, row: Column) -> Column:
        t = row["ts"]
        in_span = acc["open"].isNotNull() & (t <= acc["open"] + within)
        closed = F.struct(acc["open"].alias("first"), acc["last"].alias("last"), acc["cnt"].alias("cnt"))
        out = F.when(acc["open"].isNull() | in_span, acc["out"]).otherwise(
            F.concat(acc["out"], F.array(closed))
        )
        return F.struct(
            out.alias("out"),
            F.when(in_span, acc["open"]).otherwise(t).alias("open"),
            t.alias("last"),
            (F.when(in_span, acc["cnt"]).otherwise(F.lit(0)) + row["n"]).alias("cnt"),
        )

    def finish(acc: Column) -> Column:
        cancelled = F.col("_break_ts").isNotNull() & (F.col("_break_ts") <= acc["open"] + within)
        last = F.struct(acc["open"].alias("first"), acc["last"].alias("last"), acc["cnt"].alias("cnt"))
        return F.when(cancelled, acc["out"]).otherwise(F.concat(acc["out"], F.array(last)))

    periods = folded.select(
        "user_id", F.explode(F.aggregate("_rows", init, step, finish)).alias("p")
    ).where(F.col("p.cnt") >= n)
    return periods.select(
        "user_id",
        F.timestamp_seconds("p.first").alias("first_ts"),
        F.timestamp_seconds("p.last").alias("last_ts"),
        F.col("p.cnt").alias("cnt"),
        F.concat(F.lit(f"login fail in {within}s for "), F.col("p.cnt").cast("string"), F.lit(" times")).alias("msg"),
    )
