"""The previous row's value within a group, in an order, without one task per group.

A window partitioned only by a group puts a whole group in one task, and one log
partition can hold a large share of all records. Rows are cut into contiguous ranges
of the order column instead; a window partitioned by (group, range) finds the
previous row inside a range, and a small table of each range's last value supplies it
for the first row of the next range.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 1_000_000
MAX_RANGES = 1 << 18


def with_previous(df: DataFrame, by: str, order: str, value: str, alias: str = "previous",
                  rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``alias``: ``value`` of the row with the next-lower ``order`` in its group.

    ``order`` must be a unique non-null BIGINT within each group.
    """
    stats = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"),
                   F.count("*").alias("n")).first()
    if stats is None or stats["n"] == 0:
        return df.withColumn(alias, F.lit(None).cast(df.schema[value].dataType))
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    # At least a few ranges per core, so small inputs still spread over the cluster.
    cores = df.sparkSession.sparkContext.defaultParallelism
    ranges = max(1, min(MAX_RANGES, max(math.ceil(n / rows_per_range), 4 * cores)))
    width = max(1, math.ceil((hi - lo + 1) / ranges))
    ranged = df.withColumn("_range", F.expr(f"(`{order}` - {lo}) div {width}"))
    last = (ranged.groupBy(by, "_range").agg(F.max_by(value, order).alias("_last"))
            .withColumn("_carry", F.lag("_last").over(Window.partitionBy(by).orderBy("_range")))
            .drop("_last"))
    inside = Window.partitionBy(by, "_range").orderBy(order)
    return (ranged.join(last, [by, "_range"], "left")
            .withColumn(alias, F.when(F.row_number().over(inside) == 1, F.col("_carry"))
                        .otherwise(F.lag(value).over(inside)))
            .drop("_range", "_carry"))
