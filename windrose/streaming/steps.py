"""Streams as a series of steps: each takes the rows that have arrived and what was kept before.

A step stores what later ones need, and what it gives out, under its own number. If it
is run again after a stop, it gets the same rows and what the step before it kept, and
replaces what it had written. So nothing is lost or counted twice, whichever session goes
on with the folder. Everything inside a step is a plain DataFrame job.

Rows carry ``seq``, their place in the order of arrival. A row that arrives again is
left out. Each row is stamped with the latest event time that arrived before it, also in
earlier steps, so what is late never depends on how the stream is cut into steps.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrose.operators.sequence import running_max_before
from windrose.sources.tables import SCHEMAS, read_table

#: Event time of a row, and the latest one among the rows that arrived before it, in microseconds.
TIME, ARRIVED = "_time", "_arrived"
#: An event time after all others, which closes everything that is open.
END_OF_TIME = 1 << 62
_PROGRESS = "feed string, seq long, time long"


@dataclass(frozen=True)
class Step:
    """One step of a stream, with the tables that it reads and writes."""

    spark: SparkSession
    folder: str
    number: int
    #: Latest event time before this step, and with its own rows; null while there is none.
    before: int | None = None
    time: int | None = None

    def kept(self, name: str, schema: str) -> DataFrame:
        """What the step before kept under a name."""
        if not self.number:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/kept/{name}/step={self.number - 1}")

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """Store rows for the next step, and go on from the stored ones."""
        return self._write(rows, f"{self.folder}/kept/{name}/step={self.number}")

    def emit(self, name: str, rows: DataFrame) -> DataFrame:
        """Give out rows of this step under a name."""
        return self._write(rows, f"{self.folder}/out/{name}/step={self.number}")

    def _write(self, rows: DataFrame, path: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def emitted(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """All that steps gave out under a name, with the number of the ``step``."""
    return spark.read.schema(f"{schema}, step long").parquet(f"{folder}/out/{name}")


def last_step(spark: SparkSession, folder: str) -> int:
    """The number of the last complete step, which may have had no rows."""
    steps = spark.read.schema("number long, step long").parquet(f"{folder}/kept/steps")
    return steps.agg(F.max("number")).first()[0]


@dataclass(frozen=True)
class SteppedStream:
    """A stream job: how event times are read from rows, and what a step does with them.

    ``prepare`` adds ``TIME`` to the rows of a step (null for those without one), and
    ``take`` gets them with ``ARRIVED`` as well. Where several inputs with a ``seq`` of
    their own come together, the column ``feed`` tells them apart.
    """

    prepare: Callable[[DataFrame, Step], DataFrame]
    take: Callable[[DataFrame, Step], None]
    feed: str | None = None

    def run(self, rows: DataFrame, folder: str, trigger: dict | None = None) -> None:
        """Take the rows of a streaming DataFrame as they arrive, from where ``folder`` stopped.

        Without a ``trigger``, this ends once all that has arrived is taken; with one, such
        as ``{"processingTime": "5 seconds"}``, it goes on until the query is stopped.
        """
        query = rows.writeStream.foreachBatch(lambda batch, number: self._step(batch, folder, number))
        query = query.option("checkpointLocation", f"{folder}/checkpoint")
        query.trigger(**(trigger or {"availableNow": True})).start().awaitTermination()

    def finish(self, like: DataFrame, folder: str) -> None:
        """Close what is still open, as if no more rows came.

        If more do come, the next step of ``run`` replaces what this one gives out.
        """
        spark = like.sparkSession
        number = last_step(spark, folder) + 1
        known = Step(spark, folder, number).kept("progress", _PROGRESS).collect()
        step = Step(spark, folder, number, _slowest({r.feed: (r.seq, r.time) for r in known}), END_OF_TIME)
        none = self.prepare(spark.createDataFrame([], like.schema), step)
        self.take(none.withColumn(ARRIVED, F.lit(None).cast("long")), step)

    def _step(self, batch: DataFrame, folder: str, number: int) -> None:
        spark = batch.sparkSession
        # One row for each input.
        known = {r.feed: (r.seq, r.time) for r in Step(spark, folder, number).kept("progress", _PROGRESS).collect()}
        before = _slowest(known)
        feed, fresh = F.col(self.feed) if self.feed else F.lit(""), batch
        for name, (seq, _) in known.items():
            fresh = fresh.where((feed != name) | (F.col("seq") > seq))
        fresh = fresh.dropDuplicates(["seq", *[self.feed] * bool(self.feed)])
        prepared = self.prepare(fresh, Step(spark, folder, number, before))
        if self.feed:
            # Rows of different inputs are in no order but that of the steps.
            stamped = prepared.withColumn(ARRIVED, F.lit(before).cast("long"))
        else:
            stamped = running_max_before(prepared, "seq", TIME, ARRIVED).withColumn(ARRIVED, F.greatest(ARRIVED, F.lit(before).cast("long")))
        now = dict(known)
        for r in prepared.groupBy(feed.alias("feed")).agg(F.max("seq").alias("seq"), F.max(TIME).alias("time")).collect():
            times = [t for t in (r.time, known.get(r.feed, (None, None))[1]) if t is not None]
            now[r.feed] = r.seq, max(times, default=None)
        self.take(stamped, Step(spark, folder, number, before, _slowest(now)))
        done, progress = Step(spark, folder, number), [(name, seq, time) for name, (seq, time) in now.items()]
        done.keep("progress", spark.createDataFrame(progress, _PROGRESS))
        # Written last, as the step is complete then.
        done.keep("steps", spark.createDataFrame([(number,)], "number long"))


def _slowest(progress: dict) -> int | None:
    """The time that all inputs have reached."""
    return min((time for _, time in progress.values() if time is not None), default=None)


def replay(spark: SparkSession, data_dir: str, table: str, folder: str, slices: int = 4, rows_per_file: int = 500_000) -> DataFrame:
    """A stored table as a stream of about ``slices`` equal parts, in the order of ``seq``.

    Every part has as many files as one step reads, and each file is written by a task
    of its own.
    """
    rows = read_table(spark, data_dir, table)
    edges = sorted(set(rows.approxQuantile("seq", [i / slices for i in range(1, slices)], 0.2 / slices)))
    files = -(-rows.count() // (slices * rows_per_file)) or 1
    seq = F.col("seq")
    for low, high in zip([None, *edges], [*edges, None]):
        part = rows if low is None else rows.where(seq > int(low))
        part = part if high is None else part.where(seq <= int(high))
        part = part.repartition(files) if files > 1 else part.coalesce(1)
        part.write.mode("append").parquet(f"{folder}/{table}")
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files).parquet(f"{folder}/{table}")
