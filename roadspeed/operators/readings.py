"""Validity, quarantine and per-segment quality statistics of speed readings.

A reading is a valid event when none of the six event fields is null. Zero,
negative and implausible speeds stay valid: the mean keeps them, and the checks
below only count them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.functions.timefmt import MS_PER_HOUR, utc_hour_of_day
from roadspeed.schemas import EVENT_FIELDS


def is_valid_event() -> F.Column:
    cond = None
    for name in EVENT_FIELDS:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def valid_readings(readings: DataFrame) -> DataFrame:
    """Readings that can be events (no null among the six event fields)."""
    return readings.filter(is_valid_event())


def invalid_readings(readings: DataFrame) -> DataFrame:
    """Readings set aside, naming their null fields in wire order (``'lon,lat'``)."""
    missing = F.concat_ws(",", *[F.when(F.col(n).isNull(), F.lit(n)) for n in EVENT_FIELDS])
    return (readings.filter(~is_valid_event())
            .select("seq", "tmc_code", "arrived_at", missing.alias("missing")))


def arrival_lag_seconds() -> F.Column:
    """Landing time minus event time in seconds; negative when a clock runs ahead.

    Landing times carry microseconds, so the difference is taken in microseconds.
    """
    return (F.unix_micros("arrived_at") - F.col("timestamp") * 1000) / 1e6


def future_dated(readings: DataFrame) -> DataFrame:
    """Readings whose event time lies after their landing time (clock faults)."""
    ahead_us = F.col("timestamp") * 1000 - F.unix_micros("arrived_at")
    return (readings.filter(ahead_us > 0)
            .select("seq", "tmc_code", "timestamp", "arrived_at",
                    (ahead_us / 1e6).alias("ahead_s")))


def arrival_lag_stats(valid: DataFrame) -> DataFrame:
    """Exact per-segment arrival-delay statistics of valid readings."""
    lag = arrival_lag_seconds()
    return (valid.select("tmc_code", lag.alias("lag"))
            .groupBy("tmc_code")
            .agg(F.count("*").alias("readings"),
                 F.avg("lag").alias("mean_lag"),
                 F.min("lag").alias("min_lag"),
                 F.max("lag").alias("max_lag"),
                 F.count_if(F.col("lag") > 60).alias("over_60s"),
                 F.count_if(F.col("lag") < 0).alias("negative")))


def speed_value_checks(valid: DataFrame, high: float = 200.0) -> DataFrame:
    """Per segment, valid readings with zero, negative or implausibly high speeds."""
    return (valid.groupBy("tmc_code")
            .agg(F.count("*").alias("readings"),
                 F.count_if(F.col("speed") == 0).alias("zero"),
                 F.count_if(F.col("speed") < 0).alias("negative"),
                 F.count_if(F.col("speed") > high).alias("over_200"))
            .withColumn("share", (F.col("zero") + F.col("negative") + F.col("over_200"))
                        / F.col("readings")))


def hourly_speed_profile(valid: DataFrame) -> DataFrame:
    """Mean speed per segment and UTC hour of day, with the days that contribute."""
    return (valid.select("tmc_code", "speed",
                         utc_hour_of_day("timestamp").alias("hour"),
                         F.floor(F.col("timestamp") / (24 * MS_PER_HOUR)).alias("day"))
            .groupBy("tmc_code", "hour")
            .agg(F.avg("speed").alias("speed"), F.count("*").alias("n"),
                 F.count_distinct("day").alias("days")))


def order_key(primary="timestamp", tiebreak="seq") -> F.Column:
    """A single DECIMAL(38,0) that sorts like the pair (primary, tiebreak).

    Both inputs are BIGINT and ``tiebreak`` is non-negative, so
    ``primary * 10^19 + tiebreak`` is exact and order-preserving. As one fixed-width
    value it keeps ``min_by``/``max_by`` in a hash aggregate with map-side combining.
    """
    scale = F.lit(Decimal(10 ** 19)).cast("decimal(38,0)")
    return (F.col(primary).cast("decimal(38,0)") * scale
            + F.col(tiebreak).cast("decimal(38,0)")).cast("decimal(38,0)")


def segment_location_changes(valid: DataFrame, locations: DataFrame) -> DataFrame:
    """Segments whose readings carry more than one (lat, lon), with first and last.

    Two hash-aggregation levels, both combinable map-side, so a hot segment is
    reduced before any shuffle: first per (segment, position), then per segment.
    First and last order by (timestamp, seq), folded into one exact ordering key.
    """
    per_pair = (valid.select("tmc_code", "lat", "lon", order_key().alias("k"))
                .groupBy("tmc_code", "lat", "lon")
                .agg(F.min("k").alias("kmin"), F.max("k").alias("kmax")))
    per_segment = (per_pair.groupBy("tmc_code")
                   .agg(F.count("*").alias("pairs"),
                        F.min_by("lat", "kmin").alias("first_lat"),
                        F.min_by("lon", "kmin").alias("first_lon"),
                        F.max_by("lat", "kmax").alias("last_lat"),
                        F.max_by("lon", "kmax").alias("last_lon"))
                   .filter(F.col("pairs") > 1))
    versions = locations.groupBy("pc").agg(F.count_distinct("version").alias("versions"))
    return (per_segment
            .join(versions, per_segment["tmc_code"].cast("string") == versions["pc"], "left")
            .select("tmc_code", "pairs", "first_lat", "first_lon", "last_lat", "last_lon",
                    F.coalesce("versions", F.lit(0)).cast("long").alias("versions")))
