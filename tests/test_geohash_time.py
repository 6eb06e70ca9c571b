"""Geohash cells and offset-time parsing against plain reference definitions."""

import random

from pyspark.sql import functions as F

from roadspeed.functions.geohash import GEOHASH_ALPHABET, geohash
from roadspeed.functions.timefmt import parse_offset_time_ms, utc_text


def reference_geohash(lat, lon, precision):
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits, out, even = [], [], True
    while len(out) < precision:
        if even:
            mid = (lon_lo + lon_hi) / 2
            bits.append(1 if lon >= mid else 0)
            lon_lo, lon_hi = (mid, lon_hi) if lon >= mid else (lon_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bits.append(1 if lat >= mid else 0)
            lat_lo, lat_hi = (mid, lat_hi) if lat >= mid else (lat_lo, mid)
        even = not even
        if len(bits) == 5:
            out.append(GEOHASH_ALPHABET[int("".join(map(str, bits)), 2)])
            bits = []
    return "".join(out)


def test_geohash_examples_and_random_points(spark):
    rnd = random.Random(7)
    points = [(57.64911, 10.40744), (48.1598, 11.56305), (90.0, 180.0), (-90.0, -180.0),
              (0.0, 0.0), (48.1766, 11.5676)]
    points += [(round(rnd.uniform(-90, 90), 5), round(rnd.uniform(-180, 180), 5)) for _ in range(300)]
    df = spark.createDataFrame(points, "lat double, lon double")
    for precision in (1, 4, 5, 7, 12):
        got = df.select(geohash("lat", "lon", precision).alias("c")).collect()
        for (lat, lon), row in zip(points, got):
            assert row["c"] == reference_geohash(lat, lon, precision), (lat, lon, precision)
    assert reference_geohash(57.64911, 10.40744, 7) == "u4pruyd"
    assert reference_geohash(48.1598, 11.56305, 7) == "u281zp5"


def test_offset_times(spark):
    cases = [("2018-03-01T08:01:00Z", 1519891260000), ("2018-03-01T09:01:00+0100", 1519891260000),
             ("2018-03-01T09:01:00+01:00", 1519891260000), ("2018-03-01T09:01:00+01", 1519891260000),
             ("2018-03-01T07:01:00-01:00", 1519891260000), ("2018-03-01T08:01:00.5Z", None),
             ("2018-03-01T08:01:00", None), ("2018-02-30T08:01:00Z", None), ("", None), (None, None)]
    df = spark.createDataFrame(cases, "t string, want long")
    got = df.select("want", parse_offset_time_ms(F.col("t")).alias("got")).collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_utc_text(spark):
    df = spark.createDataFrame([(1519891500000,), (0,)], "ms long")
    got = [r[0] for r in df.select(utc_text("ms")).collect()]
    assert got == ["2018-03-01T08:05:00+0000", "1970-01-01T00:00:00+0000"]
