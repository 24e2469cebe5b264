"""Mixing sources to target weights by repeating documents a random number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrose.session import materialize

#: Exponent of a source's size in its default target weight: 1 keeps the mix as it is,
#: 0 gives every source the same share.
TEMPERATURE = 0.5
#: Numbers in the distributions of all sources up to which they are sent to every executor
#: (8 MB); beyond that, documents are joined with them by source.
BROADCAST_STEPS = 1_000_000


def _log_factorial(k: Column) -> Column:
    """Stirling's series, shifted by ten so that it is exact to double precision."""
    z = k + 11.0
    series = (z - 0.5) * F.log(z) - z + 0.9189385332046727 + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    below = k + 1.0
    for i in range(2, 11):
        below = below * (k + float(i))
    return series - F.log(below)


def poisson_steps(mean: Column) -> Column:
    """The distribution function of a Poisson variable, where it rises from 0 to 1.

    ``steps`` holds its values at ``first`` and the numbers after that. Their count grows
    with the square root of the mean.
    """
    reach = 12 * F.sqrt(mean) + 20
    first, last = F.greatest(F.floor(mean - reach), F.lit(0)).cast("int"), F.ceil(mean + reach).cast("int")
    chance = F.transform(
        F.sequence(first, last),
        lambda k: F.when(mean > 0, F.exp(k * F.log(mean) - mean - _log_factorial(k.cast("double")))).otherwise(
            F.when(k == 0, 1.0).otherwise(0.0)
        ),
    )
    start = F.struct(F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("steps"))
    added = lambda s, p: F.struct((s["sum"] + p).alias("sum"), F.array_append(s["steps"], s["sum"] + p).alias("steps"))
    return F.struct(first.alias("first"), F.aggregate(chance, start, added, lambda s: s["steps"]).alias("steps"))


def uniform(*values: Column | str) -> Column:
    """A number from 0 up to 1 that depends on the values alone."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11).cast("double") / float(1 << 53)


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0) -> DataFrame:
    """The mean number of copies of a document of each source, ``source`` and ``rate``.

    A source's share of all characters becomes its share of the weights, in a mix
    of ``size`` times the present characters. Sources that ``weights`` leaves out
    get none; without ``weights``, a source weighs its characters to the power
    ``TEMPERATURE``. A null source is a source of its own and never has a weight
    in ``weights``.
    """
    length = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    sizes = docs.groupBy("source").agg(F.sum(length).cast("double").alias("chars"))
    if weights is None:
        weight = F.pow("chars", F.lit(TEMPERATURE))
    else:
        pairs = [x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))]
        table = F.create_map(*pairs) if pairs else F.lit(None).cast("map<string,double>")
        weight = F.coalesce(F.try_element_at(table, F.coalesce("source", F.lit(""))), F.lit(0.0))
        weight = F.when(F.col("source").isNull(), 0.0).otherwise(weight)
    # A source without any text has no share to scale: its documents stay as they are.
    sizes = sizes.withColumn("weight", F.when(F.col("chars") > 0, weight).otherwise(0.0))
    sizes = materialize(sizes)
    all_chars, all_weights = sizes.agg(F.sum("chars"), F.sum("weight")).first()
    scale = size * (all_chars or 0.0) / all_weights if all_weights else 0.0
    rate = F.when(F.col("chars") > 0, F.col("weight") * scale / F.col("chars")).otherwise(1.0)
    return sizes.select("source", rate.alias("rate"))


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0, seed: int = 7
) -> DataFrame:
    """Repeat or leave out documents so that each source gets its target weight.

    Every document is drawn a Poisson number of times whose mean is its source's
    rate (see ``source_rates``). The draw inverts the distribution at a number
    hashed from the seed and ``doc_id``, so it is the same on every run, and rows
    that repeat a ``doc_id`` share it. ``docs`` has ``doc_id``, ``text`` and
    ``source``. Returns all its columns, with a row for each copy, in an order that
    is random throughout. Null texts count as no characters; an empty table gives
    an empty result.
    """
    rates = materialize(source_rates(docs, weights, size).select(
        F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("none"), poisson_steps(F.col("rate")).alias("poisson"),
    ))
    if (rates.agg(F.sum(F.size("poisson.steps"))).first()[0] or 0) <= BROADCAST_STEPS:
        rates = F.broadcast(rates)
    # Rows stay whole in a column of their own, so that no name of theirs is taken.
    named = docs.select(
        F.struct("*").alias("row"), F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("none"), F.col("doc_id").alias("id")
    )
    below = F.size(F.filter("poisson.steps", lambda step: step <= uniform(F.lit(seed), "id")))
    # The first value is 0 up to double precision, unless the distribution begins there.
    copies = F.col("poisson.first") + below
    repeated = named.join(rates, ["name", "none"]).select("row", "id", copies.alias("copies")).where("copies > 0")
    repeated = repeated.select("row", "id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    ordered = repeated.select("row", F.xxhash64(F.lit(seed + 1), "id", "copy").alias("order"))
    return ordered.repartition("order").sortWithinPartitions("order").select("row.*")
