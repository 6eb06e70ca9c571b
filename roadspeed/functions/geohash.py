"""Geohash cells computed with integer arithmetic inside the JVM (no UDF).

Standard geohash: base-32 alphabet, bits alternate starting with longitude over
[-180, 180] and latitude over [-90, 90]; a value on a midpoint goes to the upper
half, and latitude 90 / longitude 180 fall in the top cell. Quantising each axis to
``bits`` binary digits once gives the same bits as halving the interval ``bits``
times, so a cell is one floor per axis, a bit interleave and an alphabet lookup.
"""

from __future__ import annotations

import math
from collections import deque

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadspeed.functions.bbox import Box

# The geohash base-32 alphabet, in digit order.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _axis_index(value: Column, low: float, span: float, bits: int) -> Column:
    top = (1 << bits) - 1
    idx = F.floor((value - F.lit(low)) * F.lit(float(1 << bits)) / F.lit(span))
    return F.least(F.greatest(idx, F.lit(0)), F.lit(top)).cast("long")


def geohash(lat, lon, precision: int) -> Column:
    """Geohash text of (lat, lon) with ``precision`` characters (1 to 12)."""
    if not 1 <= int(precision) <= 12:
        raise ValueError("geohash precision must be between 1 and 12")
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    nbits = 5 * precision
    lon_bits, lat_bits = (nbits + 1) // 2, nbits // 2
    lon_idx = _axis_index(lon, -180.0, 360.0, lon_bits)
    lat_idx = _axis_index(lat, -90.0, 180.0, lat_bits)
    chars = []
    for c in range(precision):
        code = None
        for j in range(5):
            k = 5 * c + j
            if k % 2 == 0:
                bit = F.shiftright(lon_idx, lon_bits - 1 - k // 2).bitwiseAND(F.lit(1))
            else:
                bit = F.shiftright(lat_idx, lat_bits - 1 - k // 2).bitwiseAND(F.lit(1))
            term = F.shiftleft(bit, 4 - j)
            code = term if code is None else code.bitwiseOR(term)
        chars.append(F.substring(F.lit(GEOHASH_ALPHABET), (code + 1).cast("int"), F.lit(1)))
    cell = F.concat(*chars)
    return F.when(lat.isNotNull() & lon.isNotNull(), cell)


def covering_cells(box: Box, most: int = 64) -> list[str]:
    """At most ``most`` disjoint cells (texts of any length) that hold every point of ``box``.

    Cells that the box fills only in part are split, the largest first, as long as the
    number allows. ``most`` must be at least 4: a box may touch the corners of four cells.
    """
    def grid(value: float, low: float, span: float) -> int:
        return min(max(math.floor((value - low) * 2 ** 30 / span), 0), 2 ** 30 - 1)

    south, north = grid(box.lat_min, -90, 180), grid(box.lat_max, -90, 180)
    west, east = grid(box.lon_min, -180, 360), grid(box.lon_max, -180, 360)
    todo, done = deque([("", 0, 0)]), []  # a cell's text and its first steps on both axes
    while todo:
        cell, lat, lon = todo.popleft()
        lon_bits, lat_bits = (5 * len(cell) + 1) // 2, 5 * len(cell) // 2
        height, width = 2 ** (30 - lat_bits), 2 ** (30 - lon_bits)
        if len(cell) == 12 or south <= lat and lat + height - 1 <= north and west <= lon and lon + width - 1 <= east:
            done.append(cell)
            continue
        parts = []
        for number, letter in enumerate(GEOHASH_ALPHABET):
            bits = [number >> k & 1 for k in (4, 3, 2, 1, 0)]
            own, other = bits[0] * 4 + bits[2] * 2 + bits[4], bits[1] * 2 + bits[3]
            up, right = (own, other) if len(cell) % 2 else (other, own)  # axes take turns
            tall, wide = (height // 8, width // 4) if len(cell) % 2 else (height // 4, width // 8)
            a, b = lat + up * tall, lon + right * wide
            if a <= north and a + tall > south and b <= east and b + wide > west:
                parts.append((cell + letter, a, b))
        if len(parts) + len(todo) + len(done) <= max(most, 1) or not cell:
            todo.extend(parts)
        else:
            done.append(cell)
    return done
