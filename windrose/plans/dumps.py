"""Jobs over raw trade dump lines (``trade_dump``): parsing, quarantine, migration SQL
and statistics straight from the dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrose.operators import dump_migration as mig
from windrose.operators import shard_migration, trade_versions, trades
from windrose.session import scratch_path
from windrose.sources import dumps
from windrose.sources.tables import TRADE_COLUMNS, read_table

CSV_CUTOFF_MS = 1763596800000


def _dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_dump")


def _judged_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.judge_sql_dump(_dump(spark, data_dir))


def _judged_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.judge_insert_lines(_dump(spark, data_dir))


def _judged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.judge_trade_csv(_dump(spark, data_dir))


def parse_sql_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trade rows of the multi-row INSERT dumps."""
    return dumps.trade_rows(_judged_dump(spark, data_dir))


def parse_insert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target table and typed trade row of each single-row INSERT line."""
    rows = dumps.accepted(_judged_inserts(spark, data_dir))
    return rows.select("seq", "target_table", *TRADE_COLUMNS)


def parse_trade_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trade rows of the 36-column CSV exports."""
    return dumps.trade_rows(_judged_csv(spark, data_dir))


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected CSV lines with seq, file and reason."""
    return dumps.quarantine(_judged_csv(spark, data_dir), shardable=False)


def quarantine_dump_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected dump line, and every accepted row without an account."""
    d = dumps.quarantine(_judged_dump(spark, data_dir))
    i = dumps.quarantine(_judged_inserts(spark, data_dir))
    return d.unionByName(i)


def dump_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted dump tuples of both shapes as layout-A CSV lines."""
    return mig.dump_to_csv(_judged_dump(spark, data_dir)).unionByName(
        mig.dump_to_csv(_judged_inserts(spark, data_dir))
    )


def dump_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted dump tuples of both shapes as text: seq and the 32 columns, with NULL and numbers as written."""
    both = _judged_dump(spark, data_dir).unionByName(_judged_inserts(spark, data_dir).drop("target_table", "names"))
    texts = [dumps.literal_text(F.get("tokens", i)).alias(name) for i, name in enumerate(TRADE_COLUMNS)]
    return dumps.accepted(both).select("seq", *texts)


def shard_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dump tuple as a standalone INSERT into its account shard table."""
    return mig.shard_inserts(_judged_dump(spark, data_dir))


def shard_inserts_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard INSERTs for trades from the start time on, with a readable order time."""
    return mig.shard_inserts_since(_judged_dump(spark, data_dir))


def batch_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump tuples packed into INSERTs of at most 1000 rows per shard."""
    return mig.batch_inserts(_judged_dump(spark, data_dir))


def csv_to_batch_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV exports as batched shard INSERTs."""
    return mig.csv_to_batch_inserts(_judged_csv(spark, data_dir))


def filter_transfer_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account transfer statements without fee rows, retargeted to the non-fee table."""
    return mig.filter_transfer_dump(_dump(spark, data_dir))


def transfer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee rows dropped from the account transfer dumps, and rows in all."""
    return mig.transfer_totals(_dump(spark, data_dir))


def transfer_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the account transfer dumps that are not recognised."""
    return mig.transfer_rejects(_dump(spark, data_dir))


def count_shard_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of shard 92 before the migration cutoff in single-row INSERT files."""
    return mig.count_shard_rows(_judged_inserts(spark, data_dir))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tuple lines of the multi-row dumps."""
    return mig.distinct_rows(_judged_dump(spark, data_dir))


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump rows absent from the generated shard INSERTs (re-parsed)."""
    judged = _judged_dump(spark, data_dir)
    statements = mig.shard_inserts(judged).select("seq", F.lit("generated.sql").alias("file"), F.col("statement").alias("line"))
    target = dumps.judge_insert_lines(statements.withColumn("file", F.lit("trade_history_inserts_0.sql")))
    return mig.missing_rows(dumps.trade_rows(judged), dumps.trade_rows(target))


def migration_round_trip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard, batched INSERTs parsed back against the source tuples."""
    judged = _judged_dump(spark, data_dir)
    source = mig.shardable(judged).select("shard", *TRADE_COLUMNS)
    emitted = mig.parse_statement_tuples(mig.batch_inserts(judged)).drop("_bad")
    return mig.round_trip_check(source, emitted)


def migrate_trades(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Move all exported trades into account shards, below ``path`` if it is given.

    ``path/shards`` has the INSERT statements, in a folder per shard, and
    ``path/quarantine`` the lines and rows that could not be moved, with a reason.
    """
    path = path or scratch_path(spark, "migrated-trades")
    judged = [_judged_dump(spark, data_dir), _judged_inserts(spark, data_dir), _judged_csv(spark, data_dir)]
    rejected = [dumps.quarantine(j) for j in judged]
    rejected[0].unionByName(rejected[1]).unionByName(rejected[2]).write.parquet(f"{path}/quarantine")
    rows = [dumps.trade_rows(j) for j in judged]
    return shard_migration.migrate_trades(rows[0].unionByName(rows[1]).unionByName(rows[2]), f"{path}/shards")


def merge_trade_exports(spark: SparkSession, data_dir: str, path: str | None = None, known: str | None = None) -> DataFrame:
    """One current trade table from repeated dumps, whatever order their headers name the columns in.

    Writes the table (``current``), what is needed to merge further dumps into it
    (``versions``) and rejected lines below ``path``. ``known`` is such a path of earlier dumps.
    """
    path = path or scratch_path(spark, "merged-exports")
    judged = dumps.judge_exports(read_table(spark, data_dir, "trade_exports"))
    dumps.quarantine(judged, shardable=False).write.parquet(f"{path}/rejected")
    versions = trade_versions.fill_versions(judged)
    if known:
        earlier = spark.read.schema(versions.schema).parquet(f"{known}/versions")
        versions = trade_versions.merge_versions(earlier.unionByName(versions))
    versions.write.parquet(f"{path}/versions")
    current = trade_versions.current_trades(spark.read.schema(versions.schema).parquet(f"{path}/versions"))
    current.write.parquet(f"{path}/current")
    return spark.read.schema(current.schema).parquet(f"{path}/current")


def _dump_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    judged_d = _judged_dump(spark, data_dir)
    judged_i = _judged_inserts(spark, data_dir)
    return dumps.trade_rows(judged_d).unionByName(dumps.trade_rows(judged_i))


def dump_trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trade statistics straight from the SQL dumps."""
    return trades.trade_stats(_dump_trades(spark, data_dir))


def _csv_trades(spark: SparkSession, data_dir: str, before: int) -> DataFrame:
    rows = dumps.trade_rows(_judged_csv(spark, data_dir))
    return trades.filter_time_range(rows, end=before)


def csv_trade_stats(spark: SparkSession, data_dir: str, before: int = CSV_CUTOFF_MS) -> DataFrame:
    """Hourly trade statistics from CSV exports before the cutoff."""
    return trades.trade_stats(_csv_trades(spark, data_dir, before))


def csv_account_trade_stats(spark: SparkSession, data_dir: str, before: int = CSV_CUTOFF_MS) -> DataFrame:
    """Hourly account-level trade statistics from CSV exports before the cutoff."""
    return trades.account_trade_stats(_csv_trades(spark, data_dir, before))
