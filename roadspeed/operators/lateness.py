"""The live job's late-data rule, replayed over landed data in arrival order.

While streaming, the watermark is the highest event time seen so far minus the delay,
shared by all segments. An event is dropped when its window had already closed:
with ``M`` the highest event time among all earlier events (in arrival order) and
``E`` the end of its window, it is late when ``E - 1 <= M - delay``. An event behind
the watermark whose window is still open is kept.

``M`` is a running maximum over the whole table in arrival order. An unpartitioned
window would put every row in one task, so the prefix maximum is computed in two
levels: rows are cut into contiguous ranges of the arrival order; each range's maximum
goes into a small table whose own prefix maximum (over earlier ranges) is joined back;
inside a range a window partitioned by range supplies the rest.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadspeed.functions.timefmt import window_end_ms
from roadspeed.operators.windows import check_minutes

# Rows per arrival range of the two-level running maximum, and the most ranges the
# small range table may hold (it is broadcast, so its size is bounded here).
ROWS_PER_RANGE = 1_000_000
MAX_RANGES = 1 << 18


def with_prior_max(events: DataFrame, order: str = "seq", value: str = "timestamp",
                   rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``prior_max``: the highest ``value`` among rows earlier in ``order``.

    ``order`` must be a unique, non-null BIGINT (the arrival sequence). Null for the
    first row.
    """
    stats = events.agg(F.min(order).alias("lo"), F.max(order).alias("hi"),
                       F.count("*").alias("n")).first()
    if stats is None or stats["n"] == 0:
        return events.withColumn("prior_max", F.lit(None).cast("long"))
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    # At least a few ranges per core, so small inputs still spread over the cluster.
    cores = events.sparkSession.sparkContext.defaultParallelism
    ranges = max(1, min(MAX_RANGES, max(math.ceil(n / rows_per_range), 4 * cores)))
    width = max(1, math.ceil((hi - lo + 1) / ranges))
    ranged = events.withColumn("_range", F.expr(f"(`{order}` - {lo}) div {width}"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    range_max = (ranged.groupBy("_range").agg(F.max(value).alias("_range_max"))
                 .select("_range", F.max("_range_max").over(earlier).alias("_before")))
    inside = (Window.partitionBy("_range").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.join(F.broadcast(range_max), "_range", "left")
            .withColumn("prior_max", F.greatest(F.col("_before"), F.max(value).over(inside)))
            .drop("_range", "_before"))


def mark_late(events: DataFrame, minutes: int = 5, delay_ms: int = 60_000,
              order: str = "seq", before: int | None = None) -> DataFrame:
    """Add ``window_end_ms`` and ``late`` to every event under the live job's rule.

    ``before`` is the highest event time that came before all of ``events``.
    """
    minutes = check_minutes(minutes)
    end = window_end_ms("timestamp", minutes)
    return (with_prior_max(events, order=order)
            .withColumn("window_end_ms", end)
            .withColumn("late", F.coalesce(
                (F.col("window_end_ms") - 1) <= (F.greatest("prior_max", F.lit(before).cast("long")) - F.lit(delay_ms)),
                F.lit(False)))
            .drop("prior_max"))


def late_counts(marked: DataFrame) -> DataFrame:
    """Per segment and window: readings kept, readings late, mean speed of the late."""
    return (marked.groupBy("tmc_code", "window_end_ms")
            .agg(F.count_if(~F.col("late")).alias("kept"),
                 F.count_if(F.col("late")).alias("late"),
                 F.avg(F.when(F.col("late"), F.col("speed"))).alias("late_speed"))
            .select("tmc_code", F.timestamp_millis("window_end_ms").alias("window_end"),
                    "kept", "late", "late_speed"))
