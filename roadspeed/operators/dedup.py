"""Repeated readings of one identity (roadway message id, segment code, event time).

Polls re-deliver readings and producers re-send them, so one identity can arrive many
times, sometimes with another speed. All operators here are hash aggregates keyed by
the identity: the non-key columns are fixed-width and picked with ``min_by`` over
``seq``, so map-side combining shrinks even a very large group of copies before the
shuffle and no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IDENTITY = ("mid", "tmc_code", "timestamp")


def distinct_readings(valid: DataFrame) -> DataFrame:
    """The earliest-arrived (lowest ``seq``) reading of every identity."""
    return (valid.groupBy(*IDENTITY)
            .agg(F.min("seq").alias("seq"),
                 F.min_by("lon", "seq").alias("lon"),
                 F.min_by("lat", "seq").alias("lat"),
                 F.min_by("speed", "seq").alias("speed"),
                 F.min_by("arrived_at", "seq").alias("arrived_at"))
            .select("seq", "mid", "timestamp", "lon", "lat", "speed", "tmc_code", "arrived_at"))


def repeated_poll_readings(valid: DataFrame) -> DataFrame:
    """Per segment: readings, identities, and repeats split into exact and differing.

    A repeat is any row of an identity but its lowest-seq one; it is exact when its
    lon, lat and speed equal those of that first row. Counting rows per
    (identity, values) and then taking, per identity, the count of the value group
    that holds the lowest seq gives both numbers without a join.
    """
    per_value = (valid.groupBy(*IDENTITY, "lon", "lat", "speed")
                 .agg(F.count("*").alias("rows"), F.min("seq").alias("first_seq")))
    per_identity = (per_value.groupBy(*IDENTITY)
                    .agg(F.sum("rows").alias("rows"),
                         F.min_by("rows", "first_seq").alias("same_as_first")))
    return (per_identity.groupBy("tmc_code")
            .agg(F.sum("rows").alias("readings"), F.count("*").alias("identities"),
                 F.sum(F.col("same_as_first") - 1).alias("exact_repeats"),
                 F.sum(F.col("rows") - F.col("same_as_first")).alias("differing_repeats"))
            .select("tmc_code", F.col("readings").cast("long"), "identities",
                    F.col("exact_repeats").cast("long"), F.col("differing_repeats").cast("long")))
