"""Reports over landed speed readings: window speeds, repeats, delays and checks.

Each report reads ``speed_readings`` (and, where named, ``tmc_locations``) from a data
folder. The SQL constants state the same results for DuckDB over tables registered
under their names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.functions.timefmt import MS_PER_HOUR, utc_date
from roadspeed.operators import dedup, lateness, readings, segments, windows
from roadspeed.schemas import TILES
from roadspeed.session import job_folder, prepare, written_once
from roadspeed.sources.tables import read_output, read_table

DEFAULT_BOX = "51.05,6.90;50.95,7.10"

VALID = ("mid IS NOT NULL AND timestamp IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL "
         "AND speed IS NOT NULL AND tmc_code IS NOT NULL")


def _valid(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return readings.valid_readings(read_table(spark, root, "speed_readings"))


def _window_sql(minutes: int, source: str = "speed_readings", where: str = VALID) -> str:
    width = minutes * 60_000
    return f"""
SELECT tmc_code, epoch_ms((floor(timestamp / {width})::BIGINT + 1) * {width}) AS window_end,
       avg(speed) AS speed, count(*) AS n, arg_min(lat, seq) AS lat, arg_min(lon, seq) AS lon
FROM {source} WHERE {where}
GROUP BY tmc_code, floor(timestamp / {width})"""


# Mean speed per segment per 5-minute window, first-reported location.
SEGMENT_WINDOW_SPEEDS_SQL = _window_sql(5)
WINDOW_SPEEDS_HOURLY_SQL = _window_sql(60)
WINDOW_SPEEDS_3MIN_SQL = _window_sql(3)


def segment_window_speeds(spark: SparkSession, root: str, minutes: int = 5) -> DataFrame:
    """Mean speed per segment per ``minutes`` window over all valid readings."""
    return windows.window_speeds(_valid(spark, root), minutes)


def window_speeds_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed per segment per 60-minute window."""
    return segment_window_speeds(spark, root, 60)


def window_speeds_3min(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed per segment per 3-minute window."""
    return segment_window_speeds(spark, root, 3)


CLOSED_WINDOW_SPEEDS_SQL = f"""
WITH w AS ({SEGMENT_WINDOW_SPEEDS_SQL})
SELECT * FROM w
WHERE epoch_ms(window_end) <= (SELECT max(timestamp) - 60000 FROM speed_readings WHERE {VALID})"""


def closed_window_speeds(spark: SparkSession, root: str) -> DataFrame:
    """Windows a streaming run has emitted by the end of input (60 s watermark)."""
    valid = _valid(spark, root)
    return windows.closed_windows(windows.window_speeds(valid, 5), valid, 60_000)


DISTINCT_READINGS_SQL = f"""
SELECT min(seq) AS seq, mid, timestamp, arg_min(lon, seq) AS lon, arg_min(lat, seq) AS lat,
       arg_min(speed, seq) AS speed, tmc_code, arg_min(arrived_at, seq) AS arrived_at
FROM speed_readings WHERE {VALID}
GROUP BY mid, tmc_code, timestamp"""


def distinct_readings(spark: SparkSession, root: str) -> DataFrame:
    """One reading per identity: the earliest-arrived copy."""
    return dedup.distinct_readings(_valid(spark, root))


DISTINCT_WINDOW_SPEEDS_SQL = _window_sql(5, f"({DISTINCT_READINGS_SQL})", "true")


def distinct_window_speeds(spark: SparkSession, root: str) -> DataFrame:
    """Window speeds after removing repeated readings of one identity."""
    return windows.window_speeds(dedup.distinct_readings(_valid(spark, root)), 5)


REPEATED_POLL_READINGS_SQL = f"""
WITH v AS (SELECT * FROM speed_readings WHERE {VALID}),
first AS (SELECT mid, tmc_code, timestamp, arg_min(lon, seq) AS lon0, arg_min(lat, seq) AS lat0,
                 arg_min(speed, seq) AS speed0, min(seq) AS seq0
          FROM v GROUP BY mid, tmc_code, timestamp)
SELECT v.tmc_code, count(*) AS readings, count(DISTINCT (v.mid, v.timestamp)) AS identities,
       count(*) FILTER (WHERE v.seq <> f.seq0 AND v.lon = f.lon0 AND v.lat = f.lat0
                        AND v.speed = f.speed0) AS exact_repeats,
       count(*) FILTER (WHERE v.seq <> f.seq0 AND NOT (v.lon = f.lon0 AND v.lat = f.lat0
                        AND v.speed = f.speed0)) AS differing_repeats
FROM v JOIN first f USING (mid, tmc_code, timestamp)
GROUP BY v.tmc_code"""


def repeated_poll_readings(spark: SparkSession, root: str) -> DataFrame:
    """Per segment: repeats of an identity, exact re-deliveries vs other values."""
    return dedup.repeated_poll_readings(_valid(spark, root))


READING_ARRIVAL_LAG_SQL = f"""
WITH v AS (SELECT tmc_code, (epoch_us(arrived_at) - timestamp * 1000) / 1e6 AS lag
           FROM speed_readings WHERE {VALID})
SELECT tmc_code, count(*) AS readings, avg(lag) AS mean_lag, min(lag) AS min_lag,
       max(lag) AS max_lag, count(*) FILTER (WHERE lag > 60) AS over_60s,
       count(*) FILTER (WHERE lag < 0) AS negative
FROM v GROUP BY tmc_code"""


def reading_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per segment: exact arrival-delay statistics of valid readings."""
    return readings.arrival_lag_stats(_valid(spark, root))


SPEED_VALUE_CHECKS_SQL = f"""
SELECT tmc_code, count(*) AS readings, count(*) FILTER (WHERE speed = 0) AS zero,
       count(*) FILTER (WHERE speed < 0) AS negative, count(*) FILTER (WHERE speed > 200) AS over_200,
       (count(*) FILTER (WHERE speed = 0) + count(*) FILTER (WHERE speed < 0)
        + count(*) FILTER (WHERE speed > 200)) / count(*) AS share
FROM speed_readings WHERE {VALID} GROUP BY tmc_code"""


def speed_value_checks(spark: SparkSession, root: str) -> DataFrame:
    """Per segment: zero, negative and implausibly high speeds among valid readings."""
    return readings.speed_value_checks(_valid(spark, root))


FUTURE_DATED_READINGS_SQL = """
SELECT seq, tmc_code, timestamp, arrived_at, (timestamp * 1000 - epoch_us(arrived_at)) / 1e6 AS ahead_s
FROM speed_readings WHERE timestamp * 1000 > epoch_us(arrived_at)"""


def future_dated_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose event time lies after their landing time."""
    prepare(spark)
    return readings.future_dated(read_table(spark, root, "speed_readings"))


INVALID_READING_QUARANTINE_SQL = f"""
SELECT seq, tmc_code, arrived_at,
       concat_ws(',', CASE WHEN mid IS NULL THEN 'mid' END, CASE WHEN timestamp IS NULL THEN 'timestamp' END,
                 CASE WHEN lon IS NULL THEN 'lon' END, CASE WHEN lat IS NULL THEN 'lat' END,
                 CASE WHEN speed IS NULL THEN 'speed' END, CASE WHEN tmc_code IS NULL THEN 'tmc_code' END) AS missing
FROM speed_readings WHERE NOT ({VALID})"""


def invalid_reading_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write readings that cannot be events to a quarantine table, naming the null fields.

    A rerun over the same folder replaces the table; it is returned as written.
    """
    prepare(spark)
    found = readings.invalid_readings(read_table(spark, root, "speed_readings"))
    path = f"{job_folder(spark, 'invalid_reading_quarantine', root)}/quarantine"
    found.write.mode("overwrite").parquet(path)
    return spark.read.schema(found.schema).parquet(path)


HOURLY_SPEED_PROFILE_SQL = f"""
SELECT tmc_code, (floor(timestamp / {MS_PER_HOUR})::BIGINT % 24)::INTEGER AS hour, avg(speed) AS speed,
       count(*) AS n, count(DISTINCT floor(timestamp / 86400000)) AS days
FROM speed_readings WHERE {VALID} GROUP BY 1, 2"""


def hourly_speed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed per segment for each UTC hour of the day."""
    return readings.hourly_speed_profile(_valid(spark, root))


DAILY_SEGMENT_SUMMARY_SQL = f"""
WITH w AS ({SEGMENT_WINDOW_SPEEDS_SQL})
SELECT tmc_code, CAST(window_end - INTERVAL 5 MINUTE AS DATE) AS day, count(*) AS windows,
       sum(n) AS readings, avg(speed) AS mean_speed, min(speed) AS min_speed, max(speed) AS max_speed
FROM w GROUP BY 1, 2"""


def daily_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per segment and day: windows, readings and the spread of window means."""
    return windows.daily_segment_summary(windows.window_speeds(_valid(spark, root), 5), 5)


SEGMENT_WINDOW_COVERAGE_SQL = f"""
WITH w AS ({SEGMENT_WINDOW_SPEEDS_SQL}),
d AS (SELECT tmc_code, window_end, CAST(window_end - INTERVAL 5 MINUTE AS DATE) AS day FROM w),
g AS (SELECT *, (epoch_ms(window_end) - epoch_ms(lag(window_end) OVER (PARTITION BY tmc_code, day
                 ORDER BY window_end))) // 300000 - 1 AS gap FROM d)
SELECT tmc_code, day, count(*) AS windows, count(*) / 288.0 AS coverage, min(window_end) AS first_end,
       max(window_end) AS last_end, coalesce(max(gap), 0) AS longest_gap
FROM g GROUP BY 1, 2"""


def segment_window_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per segment and day: windows with data, coverage share and the longest gap."""
    return windows.segment_window_coverage(windows.window_speeds(_valid(spark, root), 5), 5)


def _geohash_sql(lat: str, lon: str, precision: int) -> str:
    """DuckDB text of the same integer geohash construction, for the reference SQL."""
    nbits = 5 * precision
    lon_bits, lat_bits = (nbits + 1) // 2, nbits // 2
    lon_i = f"least(greatest(floor(({lon} + 180.0) * {float(1 << lon_bits)} / 360.0), 0), {(1 << lon_bits) - 1})::BIGINT"
    lat_i = f"least(greatest(floor(({lat} + 90.0) * {float(1 << lat_bits)} / 180.0), 0), {(1 << lat_bits) - 1})::BIGINT"
    chars = []
    for c in range(precision):
        terms = []
        for j in range(5):
            k = 5 * c + j
            src, bits = (lon_i, lon_bits) if k % 2 == 0 else (lat_i, lat_bits)
            terms.append(f"(((({src}) >> {bits - 1 - k // 2}) & 1) << {4 - j})")
        chars.append(f"substr('0123456789bcdefghjkmnpqrstuvwxyz', ({' | '.join(terms)})::INTEGER + 1, 1)")
    return " || ".join(chars)


SPEED_TILES_SQL = f"""
WITH w AS ({SEGMENT_WINDOW_SPEEDS_SQL})
SELECT {_geohash_sql('lat', 'lon', 6)} AS cell, avg(speed) AS speed, count(*) AS windows,
       sum(n) AS readings, avg(lat) AS lat, avg(lon) AS lon, count(DISTINCT tmc_code) AS segments
FROM w GROUP BY 1"""


def speed_tiles(spark: SparkSession, root: str, precision: int = 6) -> DataFrame:
    """Geohash map tiles of 5-minute window speeds over the whole span."""
    return windows.speed_tiles(windows.window_speeds(_valid(spark, root), 5), precision)


MAP_TILE_PYRAMID_SQL = f"WITH w AS ({SEGMENT_WINDOW_SPEEDS_SQL}) " + " UNION ALL ".join(
    f"""SELECT {level} AS precision, {_geohash_sql('lat', 'lon', level)} AS cell, avg(speed) AS speed, count(*) AS windows,
       sum(n) AS readings, avg(lat) AS lat, avg(lon) AS lon FROM w GROUP BY 2""" for level in range(1, 8))


def map_tile_pyramid(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Speed tiles of all zoom levels, written as a table partitioned by level."""
    path = f"{out or job_folder(spark, 'map_tile_pyramid', root)}/tiles"
    finest = written_once(windows.tile_sums(windows.window_speeds(_valid(spark, root), 5)))
    windows.tile_pyramid(finest).write.mode("overwrite").partitionBy("precision").parquet(path)
    return read_output(spark, path, TILES).select(TILES.names)


TILE_WINDOW_SERIES_SQL = f"""
WITH w AS ({SEGMENT_WINDOW_SPEEDS_SQL})
SELECT {_geohash_sql('lat', 'lon', 5)} AS cell, date_trunc('hour', window_end - INTERVAL 5 MINUTE) AS hour,
       avg(speed) AS speed, count(*) AS windows, count(DISTINCT tmc_code) AS segments
FROM w GROUP BY 1, 2"""


def tile_window_series(spark: SparkSession, root: str, precision: int = 5) -> DataFrame:
    """Hourly geohash tiles of 5-minute window speeds, for a time-lapse map."""
    return windows.tile_window_series(windows.window_speeds(_valid(spark, root), 5), precision)


BBOX_READINGS_SQL = f"""
SELECT seq, mid, timestamp, lon, lat, speed, tmc_code, arrived_at FROM speed_readings
WHERE {VALID} AND lat BETWEEN 50.95 AND 51.05 AND lon BETWEEN 6.90 AND 7.10"""


def bbox_readings(spark: SparkSession, root: str, box: str = DEFAULT_BOX) -> DataFrame:
    """Valid readings whose own coordinates lie inside the box."""
    return segments.in_box(_valid(spark, root), box)


LATEST_SEGMENT_DIMENSION_SQL = """
SELECT pc, arg_max(lat, version) AS lat, arg_max(lon, version) AS lon, max(version) AS version,
       arg_max_null(road, version) AS road, arg_max_null(direction, version) AS direction
FROM tmc_locations GROUP BY pc"""


def latest_segment_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every segment code."""
    prepare(spark)
    return segments.latest_segments(read_table(spark, root, "tmc_locations"))


BBOX_SEGMENTS_SQL = f"""
SELECT pc, lat, lon FROM ({LATEST_SEGMENT_DIMENSION_SQL})
WHERE lat BETWEEN 50.95 AND 51.05 AND lon BETWEEN 6.90 AND 7.10"""


def bbox_segments(spark: SparkSession, root: str, box: str = DEFAULT_BOX) -> DataFrame:
    """Current segments inside the box."""
    return segments.in_box(latest_segment_dimension(spark, root), box).select("pc", "lat", "lon")


BBOX_WINDOW_SPEEDS_SQL = _window_sql(
    5, "speed_readings",
    f"{VALID} AND tmc_code IN (SELECT TRY_CAST(pc AS INTEGER) FROM ({BBOX_SEGMENTS_SQL}))")


def bbox_window_speeds(spark: SparkSession, root: str, box: str = DEFAULT_BOX) -> DataFrame:
    """Window speeds of the segments whose current position lies inside the box."""
    codes = (bbox_segments(spark, root, box)
             .select(F.expr("try_cast(pc AS INT)").alias("tmc_code"))
             .filter(F.col("tmc_code").isNotNull()).distinct())
    valid = _valid(spark, root).join(segments.sized_broadcast(codes), "tmc_code", "left_semi")
    return windows.window_speeds(valid, 5)


SEGMENT_GEOHASH_SQL = f"""
SELECT pc, {_geohash_sql('lat', 'lon', 7)} AS cell, substr({_geohash_sql('lat', 'lon', 7)}, 1, 4) AS cell4
FROM ({LATEST_SEGMENT_DIMENSION_SQL})"""


def segment_geohash(spark: SparkSession, root: str) -> DataFrame:
    """Geohash cell (precision 7) of every current segment."""
    return segments.segment_cells(latest_segment_dimension(spark, root), 7)


SEGMENT_LOCATION_CHANGES_SQL = f"""
WITH v AS (SELECT * FROM speed_readings WHERE {VALID}),
s AS (SELECT tmc_code, count(DISTINCT (lat, lon)) AS pairs,
             arg_min(lat, (timestamp, seq)) AS first_lat, arg_min(lon, (timestamp, seq)) AS first_lon,
             arg_max(lat, (timestamp, seq)) AS last_lat, arg_max(lon, (timestamp, seq)) AS last_lon
      FROM v GROUP BY tmc_code HAVING count(DISTINCT (lat, lon)) > 1),
ver AS (SELECT pc, count(DISTINCT version) AS versions FROM tmc_locations GROUP BY pc)
SELECT s.*, coalesce(ver.versions, 0) AS versions FROM s LEFT JOIN ver ON ver.pc = CAST(s.tmc_code AS VARCHAR)"""


def segment_location_changes(spark: SparkSession, root: str) -> DataFrame:
    """Segments whose reported coordinates changed, with first and last position."""
    prepare(spark)
    return readings.segment_location_changes(_valid(spark, root),
                                             read_table(spark, root, "tmc_locations"))


DROP_LATE_READINGS_SQL = f"""
WITH v AS (SELECT * FROM speed_readings WHERE {VALID}),
m AS (SELECT *, max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior,
             (floor(timestamp / 300000)::BIGINT + 1) * 300000 AS e FROM v)
SELECT seq, tmc_code, epoch_ms(e) AS window_end, coalesce(e - 1 <= prior - 60000, false) AS late FROM m"""


def _marked(spark: SparkSession, root: str) -> DataFrame:
    return lateness.mark_late(_valid(spark, root), minutes=5, delay_ms=60_000)


def drop_late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every valid reading marked kept or late under the live job's rule."""
    return _marked(spark, root).select(
        "seq", "tmc_code", F.timestamp_millis("window_end_ms").alias("window_end"), "late")


LIVE_RULE_WINDOW_SPEEDS_SQL = f"""
WITH d AS ({DROP_LATE_READINGS_SQL}),
k AS (SELECT v.* FROM speed_readings v JOIN d USING (seq) WHERE NOT d.late)
{_window_sql(5, 'k', 'true')}"""


def live_rule_window_speeds(spark: SparkSession, root: str) -> DataFrame:
    """Window speeds the live job would have published: late readings dropped."""
    return windows.window_speeds(_marked(spark, root).filter(~F.col("late")), 5)


LATE_READING_COUNTS_SQL = f"""
WITH d AS ({DROP_LATE_READINGS_SQL})
SELECT d.tmc_code, d.window_end, count(*) FILTER (WHERE NOT late) AS kept, count(*) FILTER (WHERE late) AS late,
       avg(v.speed) FILTER (WHERE late) AS late_speed
FROM d JOIN speed_readings v USING (seq) GROUP BY 1, 2"""


def late_reading_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per segment and window: readings the late rule keeps and drops."""
    return lateness.late_counts(_marked(spark, root))


# percentile_approx accuracy: rank error at most 1/1000 of the group size.
QUANTILE_ACCURACY = 1000
# Distinct counts use mergeable HLL sketches with 2^16 buckets (about 0.4% standard
# error); sketches, not keys, cross the shuffle, so the cost stays flat as data grows.
SKETCH_LG_K = 16


def _approx_distinct(col) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K))


def approx_segment_speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 85th percentile of speed per segment (rank error 1/1000)."""
    q = F.percentile_approx("speed", [0.5, 0.85], QUANTILE_ACCURACY)
    return (_valid(spark, root).groupBy("tmc_code")
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("tmc_code", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p85")))


def approx_arrival_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 99th percentile of arrival delay per segment."""
    q = F.percentile_approx(readings.arrival_lag_seconds(), [0.5, 0.99], QUANTILE_ACCURACY)
    return (_valid(spark, root).groupBy("tmc_code")
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("tmc_code", "n", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p99_s")))


def approx_distinct_segments_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour: exact reading count and approximate distinct segments."""
    hour_ms = F.col("timestamp") - F.pmod("timestamp", F.lit(MS_PER_HOUR))
    return (_valid(spark, root).groupBy(F.timestamp_millis(hour_ms).alias("hour"))
            .agg(F.count("*").alias("readings"),
                 _approx_distinct(F.col("tmc_code")).alias("segments")))


def approx_distinct_identities_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: exact reading count and approximate distinct identities."""
    identity = F.xxhash64("mid", "tmc_code", "timestamp")
    return (_valid(spark, root).groupBy(utc_date("timestamp").alias("day"))
            .agg(F.count("*").alias("readings"),
                 _approx_distinct(identity).alias("identities")))


SEGMENT_SPEED_ANOMALIES_SQL = f"""
WITH w AS ({SEGMENT_WINDOW_SPEEDS_SQL}),
h AS (SELECT *, hour(window_end - INTERVAL 5 MINUTE) AS hod FROM w),
p AS (SELECT *, avg(speed) OVER s AS typical, stddev_pop(speed) OVER s AS spread, count(*) OVER s AS k
      FROM h WINDOW s AS (PARTITION BY tmc_code, hod))
SELECT tmc_code, window_end, speed, typical, spread, (speed - typical) / spread AS z
FROM p WHERE k >= 10 AND spread > 0 AND abs((speed - typical) / spread) >= 3"""


def segment_speed_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """5-minute windows whose mean speed is at least 3 standard deviations away from
    the segment's usual speed in the same UTC hour of day (incidents, sensor faults)."""
    return windows.speed_anomalies(windows.window_speeds(_valid(spark, root), 5))


SLOWEST_SEGMENTS_HOURLY_SQL = f"""
WITH w AS ({WINDOW_SPEEDS_HOURLY_SQL})
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY speed, tmc_code) AS rank,
       tmc_code, speed, n, lat, lon
FROM w QUALIFY rank <= 10"""


def slowest_segments_hourly(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every UTC hour, the ``k`` segments with the lowest mean speed that hour, a
    congestion hot list for the dashboard (ties broken by segment code)."""
    return windows.slowest_segments(windows.window_speeds(_valid(spark, root), 60), k)


CONGESTION_EPISODES_SQL = f"""
WITH w AS ({SEGMENT_WINDOW_SPEEDS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY tmc_code ORDER BY speed) AS pos,
             count(*) OVER (PARTITION BY tmc_code) AS k FROM w),
f AS (SELECT tmc_code, speed AS free_speed FROM r WHERE pos = (85 * k + 99) // 100 AND speed > 0),
s AS (SELECT w.*, free_speed, epoch_ms(window_end) - 300000 * row_number() OVER (
        PARTITION BY tmc_code ORDER BY window_end) AS run
      FROM w JOIN f USING (tmc_code) WHERE speed < free_speed / 2 - 0.000001)
SELECT tmc_code, min(window_end) - INTERVAL 5 MINUTE AS start_at, max(window_end) AS end_at,
       count(*) AS windows, avg(speed) AS speed, min(speed) AS min_speed, min(free_speed) AS free_speed
FROM s GROUP BY tmc_code, run"""


def congestion_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Traffic jams: runs of 5-minute windows at under half a segment's free-flow speed."""
    return windows.congestion_episodes(windows.window_speeds(_valid(spark, root), 5))


def forecast_window_speeds(spark: SparkSession, root: str, cut: str = "2026-03-14T00:00:00Z") -> DataFrame:
    """Forecast of each later 5-minute window beside its actual and the segment's mean speed."""
    return windows.forecast_speeds(windows.window_speeds(_valid(spark, root), 5), cut)
