"""The road-segment dimension: current versions, box selection and event enrichment.

Segment codes are compared as exact text (``'01234'`` and ``'1234'`` are different
codes); a code becomes the integer ``tmc_code`` only after the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.functions.bbox import Box
from roadspeed.functions.geohash import geohash

# A dimension side is broadcast to the join only when a count proves it at most this
# many rows; otherwise the join shuffles both sides on the code.
BROADCAST_MAX_ROWS = 2_000_000


def latest_segments(locations: DataFrame) -> DataFrame:
    """One row per code text: coordinates and attributes of its greatest version.

    Rows equal in (pc, version) are equal in every column, so repeated rows and ties
    do not matter.
    """
    return (locations.groupBy("pc")
            .agg(F.max("version").alias("version"),
                 F.max_by("lat", "version").alias("lat"),
                 F.max_by("lon", "version").alias("lon"),
                 F.max_by("road", "version").alias("road"),
                 F.max_by("direction", "version").alias("direction"))
            .select("pc", "lat", "lon", "version", "road", "direction"))


def in_box(df: DataFrame, box: str | Box | None, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Rows whose point lies in the box (edges included); all rows when box is None."""
    if box is None:
        return df
    box = Box.parse(box) if isinstance(box, str) else box
    return df.filter(box.contains(lat, lon))


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when a count shows it is small enough.

    The count stops after ``max_rows + 1`` rows, so checking a large side costs no
    full scan. Beyond the bound the plain frame is returned and the join shuffles on
    its key, which adaptive execution can still turn into a broadcast from exact
    runtime sizes.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def segment_cells(segments: DataFrame, precision: int = 7) -> DataFrame:
    """Geohash cell of every segment, plus its four-character parent cell."""
    cell = geohash("lat", "lon", precision)
    return segments.select("pc", cell.alias("cell"), F.substring(cell, 1, 4).alias("cell4"))
