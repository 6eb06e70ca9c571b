"""Text renderings of numbers and points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(c) -> Column:
    """A double as its shortest round-trip decimal with at least one fractional digit.

    ``30.0``, ``48.1598``, ``-1.0``; magnitudes below 1e-3 or from 1e7 use the form
    ``1.0E-4``. This is the JVM's own double-to-text conversion, kept inside codegen.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def location_text(lat="lat", lon="lon") -> Column:
    """The ``'lat,lon'`` text of a point, as documents carry it."""
    return F.concat(double_text(lat), F.lit(","), double_text(lon))


def one_json_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object, with nothing after its end.

    The JSON functions stop at an object's end. Wrapped in an array and in an object,
    a text with anything behind it shows.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    inside = F.json_object_keys(F.concat(F.lit('{"b":'), text, F.lit("}"))) == F.array(F.lit("b"))
    return F.json_object_keys(text).isNotNull() & F.coalesce(alone & inside, F.lit(False))
