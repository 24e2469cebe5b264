"""Trade exports as raw text: multi-row SQL dumps, single-row INSERT files and CSV.

The input is a table of lines ``(seq, file, line)`` where ``seq`` is the
line's position. Every line is judged on its own shape, so files can be
split across tasks; the only per-file fact needed is where a dump's preamble
ends (its first ``INSERT INTO`` line), which is a small aggregate per file.

The judged lines are written once to the checkpoint folder (``materialize``):
every output then filters the stored verdicts instead of re-running the parse,
and filters on the verdict cannot be pushed into the parse expressions.

Each judged line carries a ``verdict``: 'ok' for an accepted tuple, 'preamble',
'header' and 'blank' for lines that are skipped silently, and
'unrecognised line' or 'bad value' for rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windrose.operators.sequence import fill_forward
from windrose.session import materialize
from windrose.sources.tables import TRADE_COLUMNS, TRADE_FIELDS

DUMP_FILE = r"^trade_history_[0-9]+\.sql$"
INSERTS_FILE = r"^trade_history_inserts_[0-9]+\.sql$"
TRANSFER_FILE = r"^account_transfer_[0-9]+\.sql$"
CSV_FILE = r"\.csv$"

OK = "ok"
UNRECOGNISED = "unrecognised line"
BAD_VALUE = "bad value"
NO_ACCOUNT = "no account"
NO_MARKET = "no market code"

# Column order of the 36-field CSV export (layout B): legs move up to
# positions 14 and 15, and four trailing test columns are discarded.
LAYOUT_B_COLUMNS = [
    "orderid", "marketid", "accountid", "marketcode", "orderside", "ordertype", "ordertimestamp",
    "lastupdated", "lasttradetimestamp", "timeinforce", "clientorderid", "status",
    "lastmatchedorderid", "lastmatchedorderid2", "leg1_price", "leg2_price", "matchedid",
    "matchedtype", "quantity", "remainingqty", "price", "triggerprice", "triggerlimit", "fees",
    "feeinstrumentid", "tradetype", "base", "counter", "market_type", "is_triggered",
    "is_liquidation", "source", "price_test", "quantity_test", "tradetype_test", "matchedtype_test",
]

_TUPLE_LINE = r"^[ \t]*\(.*\)[,;]$"
_INSERT_LINE = r"^INSERT INTO (\S+) \(([^)]*)\) VALUES\s+\((.*)\);$"


def base_name(file: Column | str = "file") -> Column:
    c = F.col(file) if isinstance(file, str) else file
    return F.regexp_extract(c, r"([^/]*)$", 1)


def without_cr(line: Column | str = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\r$", "")


def is_blank(text: Column) -> Column:
    return F.trim(text, F.lit(" \t")) == ""


def _quotes(s: Column) -> Column:
    return F.length(s) - F.length(F.replace(s, F.lit("'"), F.lit("")))


def split_tuples(body: Column, n_values: int) -> Column:
    """Tuple bodies of a multi-row VALUES list ``(a, ...), (b, ...)``, outer
    parentheses already removed.

    Pieces split at '), (' are glued back until they hold even quotes and
    ``n_values`` values, since '), (' also occurs between two parenthesised
    negative numbers inside one tuple.
    """
    sep = "), ("
    pieces = F.split(body, r"\), \(", -1)
    init = F.struct(
        F.array().cast("array<string>").alias("out"), F.lit(None).cast("string").alias("cur")
    )

    def step(acc: Column, piece: Column) -> Column:
        joined = F.when(acc["cur"].isNull(), piece).otherwise(F.concat(acc["cur"], F.lit(sep), piece))
        closed = (F.pmod(_quotes(joined), F.lit(2)) == 0) & (F.size(split_sql_values(joined)) >= n_values)
        return F.struct(
            F.when(closed, F.concat(acc["out"], F.array(joined))).otherwise(acc["out"]).alias("out"),
            F.when(closed, F.lit(None).cast("string")).otherwise(joined).alias("cur"),
        )

    def finish(acc: Column) -> Column:
        return F.when(acc["cur"].isNull(), acc["out"]).otherwise(F.concat(acc["out"], F.array(acc["cur"])))

    return F.aggregate(pieces, init, step, finish)


# A comma followed by an even number of single quotes lies outside quoted text
# ('' inside quotes adds two quotes and keeps the parity). Possessive quantifiers
# keep the look-ahead from backtracking; it is applied to one tuple at a time.
_OUTSIDE_QUOTES_COMMA = ",(?=(?:[^']*+'[^']*+')*+[^']*+$)"


def split_sql_values(inner: Column) -> Column:
    """Values of one tuple body split at commas outside single quotes, trimmed."""
    return F.transform(F.split(inner, _OUTSIDE_QUOTES_COMMA, -1), lambda v: F.trim(v, F.lit(" \t")))


def sql_value(token: Column) -> Column:
    """The value a SQL literal denotes, as text: quotes removed ('' -> '),
    NULL -> null, a parenthesised number without its parentheses."""
    quoted = token.rlike("^'.*'$") & (F.length(token) >= 2)
    unquoted = F.regexp_replace(F.substring(token, F.lit(2), F.length(token) - 2), "''", "'")
    return (
        F.when(quoted, unquoted)
        .when(token == "NULL", F.lit(None).cast("string"))
        .when(token.rlike(r"^\(.*\)$"), F.substring(token, F.lit(2), F.length(token) - 2))
        .otherwise(token)
    )


def literal_text(token: Column) -> Column:
    """What a SQL literal says: quotes and parentheses removed, NULL and numbers as written."""
    quoted = token.rlike("^'.*'$") & (F.length(token) >= 2)
    return (
        F.when(quoted, F.regexp_replace(F.substring(token, F.lit(2), F.length(token) - 2), "''", "'"))
        .when(token.rlike(r"^\(.*\)$"), F.substring(token, F.lit(2), F.length(token) - 2))
        .otherwise(token)
    )


def csv_value(token: Column) -> Column:
    """``literal_text`` in CSV: text holding a comma or double quote is wrapped in double quotes."""
    text = literal_text(token)
    needs = text.contains(",") | text.contains('"')
    return F.when(needs, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def _typed(dtype: T.DataType, text: Column) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.BooleanType):
        return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
    if isinstance(dtype, T.TimestampType):
        # Times without an offset are in UTC, whatever the session's zone.
        text = F.when(text.rlike(r"([+-]\d\d:\d\d|Z)$"), text).otherwise(F.concat(text, F.lit("+00:00")))
    return text.try_cast(dtype)


def with_typed_trade(df: DataFrame, texts: str = "_texts") -> DataFrame:
    """Add the 32 typed layout-A columns from an array of their texts (null = SQL NULL),
    and ``_bad``: some value does not fit its column type."""
    arr = F.col(texts)
    typed = df.select("*", *[_typed(t, F.get(arr, i)).alias(n) for i, (n, t) in enumerate(TRADE_FIELDS)])
    bad = F.lit(False)
    for i, (n, _) in enumerate(TRADE_FIELDS):
        bad = bad | (F.get(arr, i).isNotNull() & F.col(n).isNull())
    return typed.select("*", bad.alias("_bad"))


def preamble_ends(lines: DataFrame) -> DataFrame:
    """Per file, the seq of its first INSERT line (a small table: one row per file)."""
    return (
        lines.where(base_name("file").rlike(DUMP_FILE) & F.col("line").startswith("INSERT INTO"))
        .groupBy("file")
        .agg(F.min("seq").alias("_first_insert"))
    )


def judge_sql_dump(dump: DataFrame, ends: DataFrame | None = None) -> DataFrame:
    """Judge every line of the multi-row dumps (``trade_history_<n>.sql``).

    ``ends`` says where the preambles end, if ``dump`` is only a part of the files.
    Output: seq, file, line (as stored), text (CR removed), status, tokens (raw
    literals in column order) and the 32 typed columns.
    """
    lines = dump.where(base_name("file").rlike(DUMP_FILE))
    ends = preamble_ends(dump) if ends is None else ends
    judged = lines.join(ends, "file", "left").select("seq", "file", "line", without_cr("line").alias("text"), "_first_insert")
    text = F.col("text")
    is_tuple = text.rlike(_TUPLE_LINE)
    inner = F.regexp_extract(text, r"^[ \t]*\((.*)\)[,;]$", 1)
    tokens = F.when(is_tuple, split_sql_values(inner))
    judged = judged.select("*", tokens.alias("tokens"))
    judged = with_typed_trade(judged.select("*", F.transform("tokens", sql_value).alias("_texts")))
    bad = F.col("_bad")
    verdict = (
        F.when(F.col("_first_insert").isNull() | (F.col("seq") < F.col("_first_insert")), F.lit("preamble"))
        .when(is_blank(text), F.lit("blank"))
        .when(text.startswith("INSERT INTO"), F.lit("header"))
        .when(~is_tuple, F.lit(UNRECOGNISED))
        .when((F.size("tokens") != len(TRADE_COLUMNS)) | bad, F.lit(BAD_VALUE))
        .otherwise(F.lit(OK))
    )
    return materialize(judged.select("seq", "file", "line", "text", verdict.alias("verdict"), "tokens", *TRADE_COLUMNS))


def judge_insert_lines(dump: DataFrame) -> DataFrame:
    """Judge every line of the single-row INSERT files (``trade_history_inserts_<n>.sql``).

    Values are matched to columns by the names the line itself lists. Output:
    seq, file, line, text, status, target_table, names, tokens (in layout-A order)
    and the 32 typed columns.
    """
    lines = dump.where(base_name("file").rlike(INSERTS_FILE)).select(
        "seq", "file", "line", without_cr("line").alias("text")
    )
    text = F.col("text")
    ok_shape = text.rlike(_INSERT_LINE)
    names = F.transform(F.split(F.regexp_extract(text, _INSERT_LINE, 2), ","), lambda v: F.trim(v, F.lit(" \t")))
    values = split_sql_values(F.regexp_extract(text, _INSERT_LINE, 3))
    staged = lines.select(
        "*",
        F.when(ok_shape, F.regexp_extract(text, _INSERT_LINE, 1)).alias("target_table"),
        F.when(ok_shape, names).alias("names"),
        F.when(ok_shape, values).alias("_values"),
    )
    # Position of each layout-A column in the line's own column list (0 = absent).
    pos = [F.array_position(F.col("names"), c) for c in TRADE_COLUMNS]
    ordered = F.array(*[F.get(F.col("_values"), (p - 1).cast("int")) for p in pos])
    staged = staged.select("*", ordered.alias("tokens"))
    all_named = F.lit(True)
    for p in pos:
        all_named = all_named & (p > 0)
    staged = with_typed_trade(staged.select("*", F.transform("tokens", sql_value).alias("_texts")))
    bad = F.col("_bad")
    n = len(TRADE_COLUMNS)
    verdict = (
        F.when(is_blank(text), F.lit("blank"))
        .when(~ok_shape, F.lit(UNRECOGNISED))
        .when((F.size("names") != n) | (F.size("_values") != n) | ~all_named | bad, F.lit(BAD_VALUE))
        .otherwise(F.lit(OK))
    )
    return materialize(
        staged.select("seq", "file", "line", "text", verdict.alias("verdict"), "target_table", "names", "tokens", *TRADE_COLUMNS)
    )


def judge_exports(dump: DataFrame) -> DataFrame:
    """Judge every line of multi-row dumps whose headers name the columns in any order.

    A tuple line follows the last header above it in its file, and needs as many values.
    Output: seq, file, line, verdict, names (the columns of its header) and the 32 typed
    columns, null where the header lacks them.
    """
    lines = dump.select("seq", "file", "line", without_cr("line").alias("text"))
    named = F.when(F.col("text").startswith("INSERT INTO trade_history ("), F.regexp_extract("text", r"^[^(]*\(([^)]*)\)", 1))
    lines = fill_forward(lines.withColumn("_header", named), ["file"], ["seq"], "_header", "_columns")
    names = F.transform(F.split("_columns", ","), lambda v: F.trim(v, F.lit(" \t")))
    text = F.col("text")
    is_tuple = text.rlike(_TUPLE_LINE)
    tokens = F.when(is_tuple, split_sql_values(F.regexp_extract(text, r"^[ \t]*\((.*)\)[,;]$", 1)))
    judged = lines.select("seq", "file", "line", "text", names.alias("names"), F.transform(tokens, sql_value).alias("values"))
    place = lambda c: F.nullif(F.array_position("names", c), F.lit(0).cast("long"))
    texts = F.array(*[F.get("values", (place(c) - 1).cast("int")) for c in TRADE_COLUMNS])
    judged = with_typed_trade(judged.withColumn("_texts", texts))
    verdict = (
        F.when(F.col("names").isNull(), F.lit("preamble"))
        .when(is_blank(text), F.lit("blank"))
        .when(text.startswith("INSERT INTO"), F.lit("header"))
        .when(~is_tuple, F.lit(UNRECOGNISED))
        .when((F.size("values") != F.size("names")) | F.col("_bad"), F.lit(BAD_VALUE))
        .otherwise(F.lit(OK))
    )
    return materialize(judged.select("seq", "file", "line", verdict.alias("verdict"), "names", *TRADE_COLUMNS))


def judge_trade_csv(dump: DataFrame) -> DataFrame:
    """Judge every line of the 36-column CSV exports (files ending '.csv').

    Fields split at every comma (no quoting) and are trimmed; 'NULL' is null.
    Output: seq, file, line, text, status, fields (all 36, trimmed) and the 32 typed columns.
    """
    lines = dump.where(base_name("file").rlike(CSV_FILE)).select(
        "seq", "file", "line", without_cr("line").alias("text")
    )
    text = F.col("text")
    fields = F.transform(F.split(text, ",", -1), lambda v: F.trim(v))
    staged = lines.select("*", fields.alias("fields"))
    index = {c: i for i, c in enumerate(LAYOUT_B_COLUMNS)}

    texts = F.array(*[F.get(F.col("fields"), index[c]) for c in TRADE_COLUMNS])
    staged = with_typed_trade(staged.select("*", F.transform(texts, lambda v: F.when(v != "NULL", v)).alias("_texts")))
    bad = F.col("_bad")
    verdict = (
        F.when(is_blank(text), F.lit("blank"))
        .when(text.contains("ordertimestamp"), F.lit("header"))
        .when(F.size("fields") != len(LAYOUT_B_COLUMNS), F.lit(BAD_VALUE))
        .when(bad, F.lit(BAD_VALUE))
        .otherwise(F.lit(OK))
    )
    return materialize(staged.select("seq", "file", "line", "text", verdict.alias("verdict"), "fields", *TRADE_COLUMNS))


def accepted(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("verdict") == OK)


def trade_rows(judged: DataFrame) -> DataFrame:
    """seq and the 32 typed columns of accepted lines."""
    return accepted(judged).select("seq", *TRADE_COLUMNS)


def quarantine(judged: DataFrame, shardable: bool = True) -> DataFrame:
    """Rejected lines with a reason: seq, file, line, reason.

    With ``shardable`` an accepted row without an account is also set aside
    ('no account'), since it cannot be routed to a shard.
    """
    reason = F.when(F.col("verdict").isin(UNRECOGNISED, BAD_VALUE), F.col("verdict"))
    if shardable:
        reason = reason.when((F.col("verdict") == OK) & F.col("accountid").isNull(), F.lit(NO_ACCOUNT))
    return judged.select("seq", "file", "line", reason.alias("reason")).where(F.col("reason").isNotNull())
