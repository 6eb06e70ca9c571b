"""Log positions as runs of offsets, so that what is archived can be told without reading it.

A run covers consecutive offsets of one log partition in one state: ``archived``,
``quarantined`` or ``missing``. A log of any length is a few runs per partition, plus
those that undecodable records and gaps cut off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN_COLUMNS = ("partition", "first_offset", "last_offset", "state", "messages")
#: Offsets whose runs one task finds.
BLOCK_OFFSETS = 1_000_000


def _joined(runs: DataFrame, *within: str) -> DataFrame:
    """Neighbouring runs of one state as one; none may overlap."""
    order = Window.partitionBy("partition", *within).orderBy("first_offset")
    follows = (F.lag("last_offset").over(order) + 1 == F.col("first_offset")) & (F.lag("state").over(order) == F.col("state"))
    number = F.sum(F.when(follows, 0).otherwise(1)).over(order)
    return (runs.withColumn("_run", number).groupBy("partition", *within, "_run")
            .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
                 F.first("state").alias("state"), F.sum("messages").alias("messages"))
            .select(*RUN_COLUMNS))


def offset_runs(messages: DataFrame) -> DataFrame:
    """Runs of the offsets in ``messages`` (``partition``, ``offset``, ``decodes``).

    An offset with several messages is archived if any of them decodes. Blocks of
    offsets are handled apart, so a large partition is spread over many tasks; only
    runs, not messages, then meet by partition.
    """
    block = F.floor(F.col("offset") / BLOCK_OFFSETS)
    offsets = (messages.select("partition", block.alias("_block"), "offset", "decodes")
               .groupBy("partition", "_block", "offset").agg(F.max("decodes").alias("decodes"), F.count("*").alias("messages")))
    single = offsets.select("partition", "_block", F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"),
                            F.when(F.col("decodes"), "archived").otherwise("quarantined").alias("state"), "messages")
    return _joined(_joined(single, "_block"))


def joined_runs(runs: DataFrame) -> DataFrame:
    """The runs of several archive runs as the fewest possible ones."""
    return _joined(runs.select(*RUN_COLUMNS))


def with_missing(runs: DataFrame) -> DataFrame:
    """``runs`` and, between them, the offsets that no message has."""
    order = Window.partitionBy("partition").orderBy("first_offset")
    gaps = (runs.withColumn("_next", F.lead("first_offset").over(order)).filter(F.col("_next") > F.col("last_offset") + 1)
            .select("partition", (F.col("last_offset") + 1).alias("first_offset"), (F.col("_next") - 1).alias("last_offset"),
                    F.lit("missing").alias("state"), F.lit(0).cast("long").alias("messages")))
    return runs.unionByName(gaps)


def covered(runs: DataFrame) -> DataFrame:
    """The offsets of ``runs``, whatever their state, as the fewest possible intervals."""
    return _joined(runs.withColumn("state", F.lit("known"))).select("partition", "first_offset", "last_offset")
