"""Reports and jobs over landed traffic-flow snapshots.

The ingest job turns landed snapshots into binary event-log records: validate every
snapshot, flatten valid ones to speed events of known segments, encode and append
them; invalid snapshots go to a quarantine table with the first broken rule. It runs
as a checkpointed file stream (``available_now`` for the batch form, a 60-second
trigger for the continuous one), so no snapshot is ingested twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.functions.bbox import Box
from roadspeed.operators import documents, messages, segments, snapshots, windows
from roadspeed.plans.log import write_documents
from roadspeed.session import job_folder, prepare
from roadspeed.schemas import ADDED_RECORDS, DOCUMENT_FILES, LOG_RECORDS, REJECTED_SNAPSHOTS
from roadspeed.sources.tables import (TABLE_SCHEMAS, read_output, read_path_stream, read_response_stream,
                                       read_table, read_written, spread, table_path)
from roadspeed.streaming.runner import (AVAILABLE_NOW, BATCH_FILES, BATCH_RESPONSES, append_events, check_on_error,
                                       fail_on_first, producer_of, run_foreach_batch, span_of, unwritten, write_once)


# Landed responses are polled once a minute, so the continuous ingest fires as often.
INGEST_TRIGGER = "60 seconds"


def _segments(spark: SparkSession, root: str, box: str | None = None) -> DataFrame:
    """The current dimension, broadcast when a count shows it small enough."""
    latest = segments.latest_segments(read_table(spark, root, "tmc_locations"))
    return segments.sized_broadcast(segments.in_box(latest, box))


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return snapshots.parse_bodies(spread(read_table(spark, root, "flow_snapshots")))


def parse_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Validity of every landed snapshot, its first broken rule and its event count."""
    checked = snapshots.check_snapshots(_parsed(spark, root), _segments(spark, root))
    return checked.select("snapshot_id", "valid", "reason", "events")


def ingest_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot ingest rejects, with the first broken rule."""
    checked = snapshots.check_snapshots(_parsed(spark, root), _segments(spark, root))
    return (checked.filter(~F.col("valid"))
            .select("snapshot_id", "source_file", "fetched_at", "reason"))


def snapshot_segment_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per valid snapshot: roadways, items, items of known and unknown segments, events."""
    checked = snapshots.check_snapshots(_parsed(spark, root), _segments(spark, root))
    return (checked.filter(F.col("valid"))
            .select("snapshot_id", "roadways", "items", "known",
                    (F.col("items") - F.col("known")).alias("unknown"), "events"))


def flatten_flow_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per speed entry of every parseable body, as text, before any lookup."""
    prepare(spark)
    return snapshots.flatten_entries(spread(read_table(spark, root, "flow_snapshots")))


def snapshot_events(spark: SparkSession, root: str, box: str | None = None) -> DataFrame:
    """Typed speed events of valid snapshots for segments found in the dimension."""
    parsed = _parsed(spark, root)
    dimension = _segments(spark, root)
    valid = snapshots.valid_parsed(parsed, dimension)
    return (snapshots.events_of(valid, segments.in_box(dimension, box))
            .select("snapshot_id", "mid", "timestamp", "lon", "lat", "speed", "tmc_code"))


def unmatched_flow_items(spark: SparkSession, root: str) -> DataFrame:
    """Codes of valid snapshots that the dimension lacks, with how often they occur."""
    parsed = _parsed(spark, root)
    valid = snapshots.valid_parsed(parsed, _segments(spark, root))
    codes = segments.sized_broadcast(read_table(spark, root, "tmc_locations").select("pc").distinct())
    return snapshots.unmatched_items(valid, codes)


def snapshot_publish_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per roadway message of valid snapshots: publish time and delay to the fetch."""
    parsed = _parsed(spark, root)
    return snapshots.publish_lag(snapshots.valid_parsed(parsed, _segments(spark, root)))


REPEATED_SNAPSHOTS_SQL = """
WITH ok AS (SELECT snapshot_id, fetched_at, body FROM flow_snapshots
            WHERE http_status = 200 AND body IS NOT NULL),
f AS (SELECT snapshot_id, fetched_at, first_value(snapshot_id) OVER w AS first_id,
             first_value(fetched_at) OVER w AS first_at, row_number() OVER w AS rn
      FROM ok WINDOW w AS (PARTITION BY body ORDER BY fetched_at, snapshot_id))
SELECT snapshot_id, first_id, (epoch_us(fetched_at) - epoch_us(first_at)) / 1e6 AS gap_s
FROM f WHERE rn > 1"""


def repeated_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots whose body repeats an earlier response unchanged."""
    prepare(spark)
    return snapshots.repeated_bodies(read_table(spark, root, "flow_snapshots"))


def ingest_batch(parsed: DataFrame, dimension: DataFrame, box: str | None = None):
    """(quarantine rows, speed events) of a set of parsed snapshots.

    ``box`` keeps only segments inside it; validation still uses the whole dimension.
    """
    checked = snapshots.check_snapshots(parsed, dimension)
    quarantine = (checked.filter(~F.col("valid"))
                  .select("snapshot_id", "source_file", "fetched_at", "reason"))
    valid = snapshots.valid_parsed(parsed, dimension)
    return quarantine, snapshots.events_of(valid, segments.in_box(dimension, box) if box else dimension)


def ingest_snapshots(spark: SparkSession, landing: str, locations: str, log: str,
                     quarantine: str, checkpoint: str, trigger: str = INGEST_TRIGGER,
                     box: str | None = None, wait: bool = True, on_error: str = "quarantine",
                     log_format: str = "parquet", log_options: dict | None = None,
                     response_ids: str | None = None, max_files: int | None = None):
    """Ingest landed snapshots into the event log, exactly once per snapshot.

    ``landing`` is the folder (or file) of landed snapshots, ``locations`` the
    segment dimension table. With ``response_ids``, ``landing`` holds raw JSON responses
    instead, one file each, and the pattern finds the snapshot id in a file's path. Each
    micro-batch appends its records to ``log`` and its rejected snapshots to
    ``quarantine``; the checkpoint remembers which landed files were ingested, and
    snapshots that land again in another file add nothing, also when the job starts with
    another checkpoint. Other jobs may append to the same log. By default it fires every
    60 seconds and keeps running; ``trigger="available_now"`` drains what has landed and
    stops (the batch form). ``on_error="fail"`` stops the stream at the first rejected
    snapshot instead of quarantining it; the failed batch writes nothing and is retried
    on restart.
    """
    prepare(spark)
    check_on_error(on_error)
    if box is not None:
        Box.parse(box)
    if response_ids:
        stream = read_response_stream(spark, landing, response_ids, max_files or BATCH_RESPONSES)
    else:
        stream = read_path_stream(spark, landing, TABLE_SCHEMAS["flow_snapshots"], max_files or BATCH_FILES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Read anew each time, so that segments added while the job runs are known.
        dimension = segments.sized_broadcast(segments.latest_segments(
            spark.read.schema(TABLE_SCHEMAS["tmc_locations"]).parquet(locations)))
        # Bodies are parsed once per micro-batch; the narrow parsed paths (not the raw
        # text) are kept for the rule check, the reading check and the events.
        parsed = snapshots.parse_bodies(spread(batch)).persist()
        try:
            producer, span = producer_of(spark, checkpoint), span_of(parsed, "snapshot_id")
            rejected, events = ingest_batch(parsed, dimension, box)
            if on_error == "fail":
                fail_on_first(rejected, "snapshot", "snapshot_id")
            before = read_written(spark, quarantine, REJECTED_SNAPSHOTS)
            write_once(unwritten(rejected, before, producer, batch_id, "snapshot_id", span), quarantine, producer, batch_id)
            append_events(events, log, "snapshot", "snapshot_id", "order", span, producer, batch_id, log_format, log_options)
        finally:
            parsed.unpersist()

    return run_foreach_batch(stream, handle, checkpoint, trigger, wait=wait)


def _ingest(spark: SparkSession, root: str, job: str, trigger: str) -> DataFrame:
    folder = job_folder(spark, job, root)
    ingest_snapshots(spark, table_path(root, "flow_snapshots"), table_path(root, "tmc_locations"),
                     f"{folder}/log", f"{folder}/quarantine", f"{folder}/checkpoint", trigger)
    return read_output(spark, f"{folder}/log", LOG_RECORDS).select(F.col("source_id").alias("snapshot_id"), "value")


def ingest_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Batch ingest of landed snapshots; returns the records in the event log."""
    return _ingest(spark, root, "ingest_snapshot_files", AVAILABLE_NOW)


def ingest_responses(spark: SparkSession, landing: str, locations: str, id_pattern: str,
                     out: str) -> DataFrame:
    """Batch ingest of a folder of raw JSON responses; returns the records in the log.

    Rejected files are listed in ``out/quarantine`` with path and reason.
    """
    ingest_snapshots(spark, landing, locations, f"{out}/log", f"{out}/quarantine", f"{out}/checkpoint",
                     AVAILABLE_NOW, response_ids=id_pattern)
    return read_output(spark, f"{out}/log", LOG_RECORDS).select(F.col("source_id").alias("snapshot_id"), "value")


def ingest_snapshot_stream(spark: SparkSession, root: str, trigger: str = AVAILABLE_NOW) -> DataFrame:
    """Streaming ingest (60-second trigger when run continuously).

    With ``available_now`` it drains the landed backlog, stops and returns the log.
    """
    if trigger != AVAILABLE_NOW:
        folder = job_folder(spark, "ingest_snapshot_stream", root)
        return ingest_snapshots(spark, table_path(root, "flow_snapshots"),
                                table_path(root, "tmc_locations"), f"{folder}/log",
                                f"{folder}/quarantine", f"{folder}/checkpoint", trigger,
                                wait=False)
    return _ingest(spark, root, "ingest_snapshot_stream", AVAILABLE_NOW)


def publish_added_segments(spark: SparkSession, root: str, known_until: str = "2025-03-02T00:00:00Z",
                           out: str | None = None) -> DataFrame:
    """Publish past events of segments that the dimension gained after earlier ingests.

    A code is new when none of its versions is older than ``known_until``. The records
    of snapshots that an earlier run of this job published are not appended again.
    """
    locations = read_table(spark, root, "tmc_locations")
    limit = F.unix_millis(F.to_timestamp(F.lit(known_until)))
    added = (locations.groupBy("pc").agg(F.min("version").alias("first")).filter(F.col("first") >= limit)
             .select("pc"))
    dimension = _segments(spark, root)
    valid = snapshots.valid_parsed(_parsed(spark, root), dimension)
    events = snapshots.events_of(valid, dimension.join(added, "pc", "left_semi"))
    log = f"{out or job_folder(spark, 'publish_added_segments', root, known_until)}/log"
    records = messages.encode_events(events, keep=("snapshot_id", "pc"))
    written = read_written(spark, log, ADDED_RECORDS)
    if written is not None:
        records = records.join(written.select("snapshot_id", "pc").distinct(), ["snapshot_id", "pc"], "left_anti")
    records.write.mode("append").parquet(log)
    return read_output(spark, log, ADDED_RECORDS)


def rebuild_events_as_of(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The historic event table, with each segment where it lay at publish time.

    Rejected snapshots go to a quarantine table. Both tables are written anew.
    """
    folder = out or job_folder(spark, "rebuild_events_as_of", root)
    parsed, dimension = _parsed(spark, root), _segments(spark, root)
    rejected = snapshots.check_snapshots(parsed, dimension).filter("not valid")
    (rejected.select("snapshot_id", "source_file", "fetched_at", "reason")
     .write.mode("overwrite").parquet(f"{folder}/quarantine"))
    events = snapshots.events_as_of(snapshots.valid_parsed(parsed, dimension), read_table(spark, root, "tmc_locations"))
    events.write.mode("overwrite").parquet(f"{folder}/events")
    return read_output(spark, f"{folder}/events", events.schema)


def snapshots_to_speed_documents(spark: SparkSession, root: str, minutes: int = 5,
                                 out: str | None = None) -> DataFrame:
    """Landed snapshots straight to speed documents, without an intermediate log.

    Events keep their body order (snapshot id, then place in the body), which picks
    each window's first location. Rejected snapshots go to a quarantine folder and
    documents are written by window-end date.
    """
    parsed = _parsed(spark, root).persist()
    dimension = _segments(spark, root)
    folder = out or job_folder(spark, "snapshots_to_speed_documents", root, str(minutes))
    try:
        checked = snapshots.check_snapshots(parsed, dimension)
        (checked.filter(~F.col("valid"))
         .select("snapshot_id", "source_file", "fetched_at", "reason")
         .write.mode("overwrite").parquet(f"{folder}/quarantine"))
        events = snapshots.events_of(snapshots.valid_parsed(parsed, dimension), dimension)
        docs = documents.to_documents(windows.window_speeds(events, minutes, order="order"))
        write_documents(docs, f"{folder}/documents")
    finally:
        parsed.unpersist()
    return (read_output(spark, f"{folder}/documents", DOCUMENT_FILES)
            .select(*documents.DOCUMENT_COLUMNS))
