"""Reports and jobs over stored speed documents (the speed index).

Stored documents are read back under their mapping: an integer code, a
``'lat,lon'`` location, a numeric speed and a window-end time with an offset.
Dashboards filter them by date and roll them up into geohash tiles; maintenance jobs
find replays, reconcile the index with the event log and merge recomputed documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.functions.timefmt import MS_PER_HOUR, parse_offset_time_ms, utc_date, utc_text
from roadspeed.operators import documents, messages, readings, windows
from roadspeed.schemas import MERGED_INDEX, ROLLED_INDEX
from roadspeed.plans.log import log_window_documents
from roadspeed.plans.readings import _geohash_sql
from roadspeed.session import job_folder, prepare, written_once
from roadspeed.sources.tables import read_output, read_table, read_written, spread

DOC_COLUMNS = ("doc_id", "indexed_at", "tmc_code", "lat", "lon", "speed", "window_end")


def _stored(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return documents.read_documents(spread(read_table(spark, root, "speed_index")))


READ_SPEED_INDEX_SQL = r"""
WITH p AS (
  SELECT doc_id, indexed_at, json_type(source, '$.tmc_code') AS tt,
         json_extract_string(source, '$.tmc_code') AS tc, json_type(source, '$.location') AS lt,
         json_extract_string(source, '$.location') AS loc, json_type(source, '$.speed') AS st,
         json_extract_string(source, '$.speed') AS sp, json_type(source, '$.timestamp') AS tst,
         json_extract_string(source, '$.timestamp') AS ts
  FROM speed_index WHERE json_valid(source) AND json_type(source) = 'OBJECT')
SELECT doc_id, indexed_at, CAST(tc AS INTEGER) AS tmc_code,
       CAST(regexp_extract(loc, '^(-?\d+(\.\d+)?),', 1) AS DOUBLE) AS lat,
       CAST(regexp_extract(loc, ',(-?\d+(\.\d+)?)$', 1) AS DOUBLE) AS lon,
       CAST(sp AS DOUBLE) AS speed, strptime(ts, '%Y-%m-%dT%H:%M:%S%z') AS window_end
FROM p
WHERE tt IN ('UBIGINT', 'BIGINT') AND TRY_CAST(tc AS INTEGER) IS NOT NULL AND lt = 'VARCHAR'
  AND regexp_full_match(loc, '-?\d+(\.\d+)?,-?\d+(\.\d+)?') AND st IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  AND tst = 'VARCHAR' AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}')"""


def read_speed_index(spark: SparkSession, root: str) -> DataFrame:
    """Readable stored documents as typed rows."""
    return _stored(spark, root).select(*DOC_COLUMNS)


TIME_RANGE_DOCUMENTS_SQL = f"""
SELECT * FROM ({READ_SPEED_INDEX_SQL})
WHERE window_end BETWEEN TIMESTAMPTZ '2026-03-09 00:00:00+00' AND TIMESTAMPTZ '2026-03-09 12:00:00+00'"""


def time_range_documents(spark: SparkSession, root: str, start: str = "2026-03-09T00:00:00Z",
                         end: str = "2026-03-09T12:00:00Z") -> DataFrame:
    """Stored documents whose window end lies in [start, end] (instants)."""
    return documents.in_time_range(_stored(spark, root), start, end).select(*DOC_COLUMNS)


DASHBOARD_TILE_MAP_SQL = f"""
SELECT {_geohash_sql('lat', 'lon', 5)} AS cell, avg(speed) AS speed, count(*) AS docs,
       avg(lat) AS lat, avg(lon) AS lon
FROM ({READ_SPEED_INDEX_SQL})
WHERE window_end BETWEEN TIMESTAMPTZ '2026-03-09 00:00:00+00' AND TIMESTAMPTZ '2026-03-10 00:00:00+00'
GROUP BY 1"""


def dashboard_tile_map(spark: SparkSession, root: str, start: str = "2026-03-09T00:00:00Z",
                       end: str = "2026-03-10T00:00:00Z", precision: int = 5) -> DataFrame:
    """Dashboard tiles: documents in a date range rolled up per geohash cell."""
    return documents.tile_map(documents.in_time_range(_stored(spark, root), start, end), precision)


DASHBOARD_TILE_WINDOWS_SQL = f"""
SELECT {_geohash_sql('lat', 'lon', 4)} AS cell, window_end, avg(speed) AS speed, count(*) AS docs,
       count(DISTINCT tmc_code) AS segments
FROM ({READ_SPEED_INDEX_SQL})
WHERE window_end BETWEEN TIMESTAMPTZ '2026-03-09 06:00:00+00' AND TIMESTAMPTZ '2026-03-09 10:00:00+00'
GROUP BY 1, 2"""


def dashboard_tile_windows(spark: SparkSession, root: str,
                           start: str = "2026-03-09T06:00:00Z",
                           end: str = "2026-03-09T10:00:00Z", precision: int = 4) -> DataFrame:
    """Dashboard time slider: tile speeds per window end within a date range."""
    return documents.tile_windows(documents.in_time_range(_stored(spark, root), start, end),
                                  precision)


INDEX_DUPLICATE_DOCUMENTS_SQL = f"""
SELECT tmc_code, window_end, count(*) AS copies, count(DISTINCT speed) AS speeds,
       arg_min(doc_id, (indexed_at, doc_id)) AS first_doc
FROM ({READ_SPEED_INDEX_SQL})
GROUP BY tmc_code, window_end HAVING count(*) > 1"""


def index_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """(segment, window) pairs stored more than once."""
    return documents.duplicate_documents(_stored(spark, root))


def _computed_windows(spark: SparkSession, root: str, minutes: int = 5) -> DataFrame:
    # The codec step is opaque to column pruning, so pass it only what is used.
    events = messages.decoded_events(read_table(spark, root, "speed_log"), ("seq",))
    return windows.window_speeds(events, minutes, order="seq")


def index_log_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents against those recomputed from the event log."""
    return documents.reconcile(_stored(spark, root), _computed_windows(spark, root))


MERGED_COLUMNS = ("id", "tmc_code", "location", "speed", "timestamp", "origin")


def _stored_as_documents(stored: DataFrame) -> DataFrame:
    """The latest stored copy per id, as documents with UTC timestamps and dates."""
    return (documents.latest_documents(stored)
            .withColumn("end_ms", F.unix_millis("window_end"))
            .select(documents.document_id("tmc_code", "end_ms").alias("id"), "tmc_code",
                    "location", "speed", utc_text("end_ms").alias("timestamp"),
                    utc_date("end_ms").alias("date")))


def table_of_record(spark: SparkSession, records: str) -> DataFrame | None:
    """The merged index: for every window-end date, its latest committed version."""
    rows = read_written(spark, records, MERGED_INDEX)
    if rows is None:
        return None
    latest = rows.groupBy("date").agg(F.max("v").alias("v"))
    return rows.join(latest, ["date", "v"]).drop("v")


def merge_into_index(spark: SparkSession, existing: DataFrame, new: DataFrame, records: str) -> DataFrame:
    """Merge ``new`` documents into ``existing`` and recorded ones and record what changed.

    The table of record under ``records`` is partitioned by window-end ``date`` and
    version ``v``; a merge writes a new version of only the dates whose documents differ
    from their latest one, and readers take each date's latest version. Merging the same
    documents again writes nothing.
    """
    current = table_of_record(spark, records)
    if current is not None:
        existing = existing.unionByName(current.join(existing.select("id"), "id", "left_anti").select(existing.columns))
    merged = written_once(documents.upsert(existing, new, extra=("date",)))
    changed = _fingerprints(merged)
    if current is not None:
        changed = changed.join(_fingerprints(current), ["date", "n", "sum"], "left_anti")
    version = _latest_version(spark, records) + 1
    (merged.join(F.broadcast(changed.select("date")), "date").withColumn("v", F.lit(version)).write.mode("append")
     .partitionBy("date", "v").parquet(records))
    merged_table = table_of_record(spark, records)
    if merged_table is None:
        return spark.createDataFrame([], MERGED_INDEX).select(*MERGED_COLUMNS)
    return merged_table.select(*MERGED_COLUMNS)


def _fingerprints(docs: DataFrame) -> DataFrame:
    """One row per date that tells its documents from any others."""
    return docs.groupBy("date").agg(F.count("*").alias("n"), F.sum(F.xxhash64(*MERGED_COLUMNS).cast("decimal(38,0)")).alias("sum"))


def _latest_version(spark: SparkSession, records: str) -> int:
    """Highest committed version under ``records`` (0 when there is none yet)."""
    return int(read_output(spark, records, MERGED_INDEX).agg(F.max("v")).first()[0] or 0)


def index_upsert_by_window(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge documents recomputed from the log into the index, one per (segment, window).

    Every run takes the stored documents of that moment (latest copy per id), also those
    stored since the last one; repeating a merge changes nothing.
    """
    prepare(spark)
    records = f"{out or job_folder(spark, 'index_upsert_by_window', root)}/records"
    events = messages.decoded_events(read_table(spark, root, "speed_log"), ("seq",))
    new = written_once(log_window_documents(events, 5).withColumn("date", utc_date("end_ms")))
    return merge_into_index(spark, _stored_as_documents(_stored(spark, root)), new, records)


def rollup_speed_index(spark: SparkSession, root: str, cutoff: str = "2026-03-09T00:00:00Z",
                       out: str | None = None) -> DataFrame:
    """Shrink the stored index: documents up to ``cutoff`` become one per segment and hour.

    The result becomes the stored index of ``out``. Documents stored since the last run are
    included; running again without any changes nothing. An hour of a segment whose
    documents have been deleted from the folder since keeps what the index has.
    """
    prepare(spark)
    path = f"{out or job_folder(spark, 'rollup_speed_index', root)}/index"
    docs = documents.latest_documents(_stored(spark, root)).withColumn("docs", F.lit(1).cast("long"))
    rolled = read_written(spark, path, ROLLED_INDEX)
    if rolled is not None:
        hour = F.ceil(F.unix_millis("window_end") / MS_PER_HOUR)
        before = (rolled.withColumn("window_end", F.timestamp_millis(parse_offset_time_ms(F.col("timestamp"))))
                  .withColumn("hour", hour).join(docs.select("tmc_code", hour.alias("hour")).distinct(), ["tmc_code", "hour"], "left_anti"))
        docs = docs.unionByName(before.select(docs.columns))
    # Written aside first: the stored index is replaced while it would be read.
    written_once(documents.hourly_before(docs, cutoff)).write.mode("overwrite").parquet(path)
    return read_output(spark, path, ROLLED_INDEX)


def speed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Speed documents of 5-minute window speeds over landed readings."""
    prepare(spark)
    valid = readings.valid_readings(read_table(spark, root, "speed_readings"))
    return documents.to_documents(windows.window_speeds(valid, 5)).select(*documents.DOCUMENT_COLUMNS)


SPEED_DOCUMENTS_SQL = """
WITH w AS (
  SELECT tmc_code, (floor(timestamp / 300000)::BIGINT + 1) * 300000 AS end_ms, avg(speed) AS speed,
         arg_min(lat, seq) AS lat, arg_min(lon, seq) AS lon
  FROM speed_readings WHERE mid IS NOT NULL AND timestamp IS NOT NULL AND lon IS NOT NULL
    AND lat IS NOT NULL AND speed IS NOT NULL AND tmc_code IS NOT NULL
  GROUP BY tmc_code, floor(timestamp / 300000))
SELECT tmc_code, CAST(lat AS VARCHAR) || ',' || CAST(lon AS VARCHAR) AS location, speed,
       strftime(epoch_ms(end_ms), '%Y-%m-%dT%H:%M:%S') || '+0000' AS timestamp
FROM w"""


def bulk_index_lines(spark: SparkSession, root: str, index: str = "traffic-speeds",
                     out: str | None = None) -> DataFrame:
    """Bulk-index line pairs of the speed documents, written as NDJSON text files."""
    prepare(spark)
    valid = readings.valid_readings(read_table(spark, root, "speed_readings"))
    lines = written_once(documents.bulk_lines(documents.to_documents(windows.window_speeds(valid, 5)), index))
    out = out or f"{job_folder(spark, 'bulk_index_lines', root, index)}/lines"
    lines.select(F.concat_ws("\n", "action", "doc").alias("pair")).write.mode("overwrite").text(out)
    return lines
