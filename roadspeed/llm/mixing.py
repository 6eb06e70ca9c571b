"""Mix document sources to target weights by Poisson replication.

A source's repetition rate is the characters it should contribute over those it has.
Each document draws how often it appears from a Poisson distribution with that mean: a
hash of its id gives a uniform number, and the inverted distribution turns that into a
count. Counts are independent, reproducible and right in the mean, also for rates that
aren't whole, and no document needs to know of another. The copies are then dealt to
partitions and ordered within them by another hash, which shuffles them globally.

Rows: a null source is a source of its own; null texts weigh nothing. Rows that repeat
a ``doc_id`` and text draw alike. A source without a positive target isn't drawn. Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspeed.llm.common import cut_lineage, shuffle_partitions, sized

SEED = 17
#: Of higher rates only this much is drawn; the rest, a whole number, is certain.
DRAWN_RATE = 500


def source_sizes(docs: DataFrame) -> DataFrame:
    """(``source``, ``size``): characters per source."""
    return docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Targets between the natural mix (exponent 1) and equal shares (0)."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def poisson_steps(rate: Column) -> Column:
    """The distribution function of a Poisson variable at 0, 1, 2, ... until it is 1.

    Terms are built from logarithms, so that large rates don't underflow. The array ends
    where what is left is below any uniform number a double can tell from 1.
    """
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log"), F.lit(0.0).alias("total"), F.array().cast("array<double>").alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log = F.when(k == 0, -rate).otherwise(state["log"] + F.log(rate / k))
        total = state["total"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("total"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(0), last), start, add, lambda state: state["steps"])


def _uniform(*what: Column) -> Column:
    """A number in (0, 1) from a hash."""
    return (F.shiftrightunsigned(F.xxhash64(*what), 11).cast("double") + 0.5) / float(1 << 53)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, total: float = 1.0, seed: int = SEED) -> DataFrame:
    """Repeat and shuffle ``docs`` so that sources reach their target shares.

    ``weights`` has one row (``source``, ``weight``) per source, in any unit; by default
    sources are tempered. ``total`` is the size of the mix over that of ``docs``.
    Returns the drawn rows with ``copy`` (INT from 0; a column of that name is replaced).
    """
    sizes = cut_lineage(source_sizes(docs))
    weights = (tempered_weights(sizes) if weights is None else weights).select(
        F.col("source").alias("__source"), F.greatest(F.col("weight"), F.lit(0.0)).alias("weight"))
    known = sizes.join(weights, sizes["source"].eqNullSafe(F.col("__source")))
    sums = known.agg(F.sum("weight").alias("weights"), F.sum("size").alias("sizes")).first()
    chars_per_weight = total * (sums.sizes or 0.0) / (sums.weights or 1.0)
    rates = cut_lineage(known.where("size > 0 and weight > 0")
                        .withColumn("rate", F.col("weight") * chars_per_weight / F.col("size"))
                        .withColumn("__sure", F.floor(F.greatest(F.col("rate") - DRAWN_RATE, F.lit(0.0))))
                        .select("__source", "__sure", poisson_steps(F.col("rate") - F.col("__sure")).alias("__steps")))
    docs = docs.drop("copy")
    drawn = docs.join(sized(rates, 20_000), docs["source"].eqNullSafe(rates["__source"])).drop("__source")
    uniform = _uniform(F.lit(seed), F.col("doc_id"))
    count = F.col("__sure") + F.size(F.filter("__steps", lambda step: step < uniform))
    copies = (drawn.withColumn("__count", count.cast("int")).drop("__steps", "__sure").where("__count > 0")
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("__count") - 1))).drop("__count")
              .withColumn("__order", F.xxhash64(F.lit(seed + 1), "doc_id", "copy")))
    return (copies.repartition(shuffle_partitions(docs.sparkSession), "__order")
            .sortWithinPartitions("__order").drop("__order"))
