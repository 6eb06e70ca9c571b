"""Mean speed per road segment per event-time window, and roll-ups of those windows.

Windows are tumbling, ``minutes`` long and aligned to the epoch; a result carries the
window's exclusive end. Only windows holding a reading produce a row: gaps are not
filled. The location of a window is that of its reading with the lowest ``seq``
(location is not a grouping key). Every aggregate here is a hash aggregate with
map-side partial combining, so a hot segment is reduced before the shuffle, and the
shuffle key is (segment, window), which spreads even a hot segment over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadspeed.functions.geohash import geohash
from roadspeed.functions.timefmt import MS_PER_HOUR, window_end_ms, utc_date

WINDOW_COLUMNS = ("tmc_code", "window_end", "speed", "n", "lat", "lon")

# Windows without any departure that a forecast adds to those of a segment, and to those
# of a segment at one hour.
SEGMENT_PRIOR, HOUR_PRIOR = 0.3, 10


def check_minutes(minutes: int) -> int:
    if int(minutes) != minutes or minutes < 1:
        raise ValueError(f"window length must be a whole number of minutes >= 1, got {minutes}")
    return int(minutes)


def window_speeds(events: DataFrame, minutes: int = 5, order: str = "seq") -> DataFrame:
    """Mean speed, reading count and first location per (segment, window).

    ``events`` needs ``tmc_code``, ``timestamp`` (epoch ms), ``speed``, ``lat``,
    ``lon`` and a unique ordering column ``order`` that picks the first location.
    """
    minutes = check_minutes(minutes)
    return (events
            .select("tmc_code", "speed", "lat", "lon", F.col(order).alias("_order"),
                    window_end_ms("timestamp", minutes).alias("_end"))
            .groupBy("tmc_code", "_end")
            .agg(F.avg("speed").alias("speed"),
                 F.count("*").alias("n"),
                 F.min_by("lat", "_order").alias("lat"),
                 F.min_by("lon", "_order").alias("lon"))
            .select("tmc_code", F.timestamp_millis("_end").alias("window_end"),
                    "speed", "n", "lat", "lon"))


def closed_windows(windows: DataFrame, events: DataFrame, delay_ms: int = 60_000) -> DataFrame:
    """Windows a streaming run has closed by the end of input.

    The watermark is the highest event time of all events minus ``delay_ms``, shared
    by all segments; a window is closed when its end is at or before it. The maximum
    is a scalar subquery: one partial max per task, then a filter.
    """
    mark = events.agg(F.max("timestamp") - F.lit(delay_ms)).scalar()
    return windows.filter(F.unix_millis("window_end") <= mark)


def daily_segment_summary(windows: DataFrame, minutes: int = 5) -> DataFrame:
    """Per segment and UTC day of the window start: counts and window-mean spread."""
    start = F.unix_millis("window_end") - minutes * 60_000
    return (windows.withColumn("day", utc_date(start))
            .groupBy("tmc_code", "day")
            .agg(F.count("*").alias("windows"), F.sum("n").alias("readings"),
                 F.avg("speed").alias("mean_speed"), F.min("speed").alias("min_speed"),
                 F.max("speed").alias("max_speed")))


def segment_window_coverage(windows: DataFrame, minutes: int = 5) -> DataFrame:
    """Per segment and day: windows with data, coverage share and the longest gap.

    A (segment, day) holds at most 24*60/minutes windows, so the ordered window that
    finds gaps works on a bounded partition whatever the data volume or skew.
    """
    per_day = 24 * 60 // minutes
    width = minutes * 60_000
    end_ms = F.unix_millis("window_end")
    w = (windows.select("tmc_code", "window_end", end_ms.alias("end_ms"))
         .withColumn("day", utc_date(F.col("end_ms") - width)))
    by_day = Window.partitionBy("tmc_code", "day").orderBy("end_ms")
    gaps = w.withColumn("gap", ((F.col("end_ms") - F.lag("end_ms").over(by_day)) / width - 1)
                        .cast("long"))
    return (gaps.groupBy("tmc_code", "day")
            .agg(F.count("*").alias("windows"),
                 F.min("window_end").alias("first_end"), F.max("window_end").alias("last_end"),
                 F.coalesce(F.max("gap"), F.lit(0)).cast("long").alias("longest_gap"))
            .select("tmc_code", "day", "windows",
                    (F.col("windows") / F.lit(float(per_day))).alias("coverage"),
                    "first_end", "last_end", "longest_gap"))


def speed_tiles(windows: DataFrame, precision: int = 6) -> DataFrame:
    """Geohash tiles over the whole span: unweighted mean of window means per cell."""
    return (windows.withColumn("cell", geohash("lat", "lon", precision))
            .groupBy("cell")
            .agg(F.avg("speed").alias("speed"), F.count("*").alias("windows"),
                 F.sum("n").alias("readings"), F.avg("lat").alias("lat"),
                 F.avg("lon").alias("lon"), F.count_distinct("tmc_code").alias("segments")))


def tile_sums(windows: DataFrame, precision: int = 7) -> DataFrame:
    """Per geohash cell: sums from which the tiles of this and every coarser level follow."""
    return (windows.groupBy(geohash("lat", "lon", precision).alias("cell"))
            .agg(F.count("*").alias("windows"), F.sum("n").alias("readings"), *(F.sum(c).alias(c) for c in ("speed", "lat", "lon"))))


def tile_pyramid(sums: DataFrame, precision: int = 7) -> DataFrame:
    """Tiles of all zoom levels, each summed from the next finer one.

    ``sums`` are those of ``tile_sums`` at ``precision``. A tile's speed is the unweighted
    mean of its windows' speeds, as in ``speed_tiles``.
    """
    levels = []
    for level in range(precision, 0, -1):
        if level < precision:
            sums = (sums.groupBy(F.substring("cell", 1, level).alias("cell"))
                    .agg(*(F.sum(c).alias(c) for c in ("windows", "readings", "speed", "lat", "lon"))))
        means = [(F.col(c) / F.col("windows")).alias(c) for c in ("lat", "lon")]
        levels.append(sums.select(F.lit(level).alias("precision"), "cell", (F.col("speed") / F.col("windows")).alias("speed"),
                                  "windows", "readings", *means))
    return reduce(DataFrame.unionByName, levels)


def tile_window_series(windows: DataFrame, precision: int = 5, minutes: int = 5) -> DataFrame:
    """Hourly geohash tiles for a time-lapse map: mean window speed per cell and hour."""
    start = F.unix_millis("window_end") - minutes * 60_000
    hour = F.timestamp_millis(start - F.pmod(start, F.lit(MS_PER_HOUR)))
    return (windows.select(geohash("lat", "lon", precision).alias("cell"), hour.alias("hour"),
                           "speed", "tmc_code")
            .groupBy("cell", "hour")
            .agg(F.avg("speed").alias("speed"), F.count("*").alias("windows"),
                 F.count_distinct("tmc_code").alias("segments")))


def speed_anomalies(windows: DataFrame, minutes: int = 5, threshold: float = 3.0,
                    min_windows: int = 10) -> DataFrame:
    """Windows whose mean speed departs from the segment's usual speed at that hour.

    ``typical`` and ``spread`` are the mean and population standard deviation of the
    segment's window means in the same UTC hour of day over all days. A window is
    returned when its (segment, hour) has at least ``min_windows`` windows, a positive
    spread, and ``|z| >= threshold`` with ``z = (speed - typical) / spread``. A
    (segment, hour) holds at most 60/minutes windows per day, so the statistics come
    from a window whose partitions grow with the span in days, not with data volume
    or segment skew.
    """
    start = F.unix_millis("window_end") - minutes * 60_000
    hour = F.pmod(F.floor(start / MS_PER_HOUR), F.lit(24)).cast("int")
    same_hour = Window.partitionBy("tmc_code", "_hour")
    z = (F.col("speed") - F.col("typical")) / F.col("spread")
    return (windows.select("tmc_code", "window_end", "speed", hour.alias("_hour"))
            .withColumn("typical", F.avg("speed").over(same_hour))
            .withColumn("spread", F.stddev_pop("speed").over(same_hour))
            .withColumn("_k", F.count("*").over(same_hour))
            .filter((F.col("_k") >= min_windows) & (F.col("spread") > 0)
                    & (F.abs(z) >= threshold))
            .select("tmc_code", "window_end", "speed", "typical", "spread", z.alias("z")))


def congestion_episodes(windows: DataFrame, minutes: int = 5) -> DataFrame:
    """Unbroken runs of windows in which a segment moves at under half its free-flow speed.

    Free flow is the window speed at rank ``ceil(0.85 k)`` of a segment's ``k`` windows;
    segments without a positive one give no rows. A window that isn't slow, or is missing,
    ends a run. All steps share one exchange by segment, whose rows are windows: their
    number grows with the time span, not with the readings.
    """
    segment = Window.partitionBy("tmc_code")
    width = minutes * 60_000
    rank = F.expr("(85 * count(*) over (partition by tmc_code) + 99) div 100")
    at_rank = F.when(F.row_number().over(segment.orderBy("speed")) == rank, F.col("speed"))
    slow = (windows.select("tmc_code", F.unix_millis("window_end").alias("end"), "speed", at_rank.alias("_free"))
            .withColumn("free_speed", F.max("_free").over(segment))
            .filter((F.col("free_speed") > 0) & (F.col("speed") < F.col("free_speed") / 2 - 0.000001)))
    run = F.col("end") - F.row_number().over(segment.orderBy("end")) * width
    return (slow.withColumn("_run", run).groupBy("tmc_code", "_run")
            .agg(F.timestamp_millis(F.min("end") - width).alias("start_at"),
                 F.timestamp_millis(F.max("end")).alias("end_at"), F.count("*").alias("windows"),
                 F.avg("speed").alias("speed"), F.min("speed").alias("min_speed"),
                 F.first("free_speed").alias("free_speed")).drop("_run"))


def forecast_speeds(windows: DataFrame, cut: str) -> DataFrame:
    """Forecast the window speeds after ``cut`` from those up to it.

    A forecast adds up the usual speed of all segments at that hour of a weekday or
    weekend day, the segment's own departure from it, and its departure at that hour.
    Few windows say little, so departures are drawn towards zero.
    ``usual`` is the segment's plain mean. Segments without history are left out.
    """
    start = F.unix_millis("window_end") - 1
    day = F.floor(start / (24 * MS_PER_HOUR))
    slot = F.floor(start / MS_PER_HOUR) % 24 + F.when((day + 3) % 7 >= 5, 24).otherwise(0)
    slotted = windows.select("tmc_code", "window_end", "speed", slot.alias("slot"))
    before = F.col("window_end") <= F.to_timestamp(F.lit(cut))
    history, later = slotted.filter(before), slotted.filter(~before)

    def departure(prior, *others):
        return F.sum(F.col("speed") - sum(F.col(c) for c in others)) / (F.count("*") + prior)

    by_slot = history.groupBy("slot").agg(F.avg("speed").alias("at_hour"))
    known = history.join(F.broadcast(by_slot), "slot")  # at most 48 rows
    by_segment = known.groupBy("tmc_code").agg(departure(SEGMENT_PRIOR, "at_hour").alias("own"), F.avg("speed").alias("usual"))
    both = (known.join(by_segment, "tmc_code").groupBy("tmc_code", "slot")
            .agg(departure(HOUR_PRIOR, "at_hour", "own").alias("own_at_hour")))
    mean = history.agg(F.avg("speed")).scalar()
    predicted = F.coalesce("at_hour", mean) + F.col("own") + F.coalesce("own_at_hour", F.lit(0.0))
    return (later.join(by_segment, "tmc_code").join(F.broadcast(by_slot), "slot", "left")
            .join(both, ["tmc_code", "slot"], "left")
            .select("tmc_code", "window_end", "speed", "usual", predicted.alias("predicted")))


def slowest_segments(windows: DataFrame, k: int = 10) -> DataFrame:
    """Per window end, the ``k`` segments with the lowest mean speed (ties by code).

    Ranking happens within one window end, a partition of at most one row per
    segment, so its size is bounded by the segment count, not by the readings.
    """
    by_end = Window.partitionBy("window_end").orderBy("speed", "tmc_code")
    return (windows.withColumn("rank", F.row_number().over(by_end))
            .filter(F.col("rank") <= k)
            .select("window_end", "rank", "tmc_code", "speed", "n", "lat", "lon"))
