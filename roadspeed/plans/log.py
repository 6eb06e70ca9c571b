"""Jobs and reports over the binary event log and the readings it carries.

Reports (encode, decode, quarantine, round trip, partition summary) are lazy plans.
Jobs that maintain tables run as checkpointed streams whose ``available_now`` form is
the batch job: each run consumes only what landed since the last one, and every
micro-batch writes its own replaceable partition, so reruns and restarts add nothing
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadspeed.functions.timefmt import utc_date
from roadspeed.operators import documents, lateness, messages, ordered, positions, readings, windows
from roadspeed.operators.segments import sized_broadcast
from roadspeed.schemas import DOCUMENT_FILES, EVENT, INVALID_READINGS, LOG_RECORDS, POSITION_RUNS
from roadspeed.session import job_folder, prepare, written_once
from roadspeed.sources.tables import (TABLE_SCHEMAS, read_log_stream, read_output, read_path_stream, read_table,
                                       read_written, table_path)
from roadspeed.streaming.runner import (AVAILABLE_NOW, BATCH_FILES, append_events, batch_folder, check_on_error,
                                       is_written, producer_of, run_foreach_batch, span_of, unwritten, write_once)

LOG_KEEP = ("seq", "partition", "offset", "log_time")


def _valid(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return readings.valid_readings(read_table(spark, root, "speed_readings"))


def encode_event_messages(spark: SparkSession, root: str) -> DataFrame:
    """Binary log record of every valid reading, keyed by ``seq``."""
    return messages.encode_events(_valid(spark, root), keep=("seq",))


def decode_event_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed events of every log record that decodes exactly."""
    prepare(spark)
    return messages.decoded_events(read_table(spark, root, "speed_log"), LOG_KEEP)


def decode_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Log records that do not decode, with the kind of failure."""
    prepare(spark)
    return messages.undecodable(read_table(spark, root, "speed_log"))


def message_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings encoded and decoded back; every field must survive unchanged."""
    encoded = messages.encode_events(_valid(spark, root), keep=("seq",))
    return (messages.decode_messages(encoded, keep=("seq",))
            .select("seq", "mid", "timestamp", "lon", "lat", "speed", "tmc_code"))


def events_tsv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Tab-separated lines of valid readings in wire order, written as text files."""
    lines = written_once(messages.events_tsv(_valid(spark, root)))
    out = out or f"{job_folder(spark, 'events_tsv_export', root)}/lines"
    lines.select("line").write.mode("overwrite").text(out)
    return lines


EVENTS_TSV_EXPORT_SQL = """
SELECT seq, concat_ws(chr(9), mid, CAST(timestamp AS VARCHAR), CAST(lon AS VARCHAR),
       CAST(lat AS VARCHAR), CAST(speed AS VARCHAR), CAST(tmc_code AS VARCHAR)) AS line
FROM speed_readings WHERE mid IS NOT NULL AND timestamp IS NOT NULL AND lon IS NOT NULL
  AND lat IS NOT NULL AND speed IS NOT NULL AND tmc_code IS NOT NULL"""


def log_partition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per log partition: messages, offset and time range, undecodable records, retries.

    A retry is a record whose non-null value equals the value of the record at the
    next-lower offset of the same partition. Values are compared by their digests, so
    the records themselves are not shuffled.
    """
    prepare(spark)
    log = read_table(spark, root, "speed_log")
    with_prev = ordered.with_previous(log.select("partition", "offset", "log_time", F.sha2("value", 256).alias("value")),
                                      "partition", "offset", "value", "prev_value")
    retry = F.col("value").isNotNull() & (F.col("value") == F.col("prev_value"))
    summary = (with_prev.groupBy("partition")
               .agg(F.count("*").alias("messages"), F.min("offset").alias("min_offset"),
                    F.max("offset").alias("max_offset"), F.min("log_time").alias("first_time"),
                    F.max("log_time").alias("last_time"),
                    F.count_if(F.coalesce(retry, F.lit(False))).alias("retries")))
    failures = (messages.undecodable(log).groupBy("partition")
                .agg(F.count("*").alias("undecodable")))
    return (summary.join(failures, "partition", "left")
            .select("partition", "messages", "min_offset", "max_offset", "first_time",
                    "last_time", F.coalesce("undecodable", F.lit(0)).alias("undecodable"),
                    "retries"))


def log_window_documents(events: DataFrame, minutes: int = 5) -> DataFrame:
    """Documents of ``minutes`` windows over decoded log events (first location by seq)."""
    return documents.to_documents(windows.window_speeds(events, minutes, order="seq"))


def write_documents(docs: DataFrame, path: str) -> None:
    """Write documents as parquet partitioned by window-end date.

    A document replaces the earlier one with its id; all others stay, also those of the
    same date, so a rerun duplicates nothing and a day can be rebuilt in parts. Only
    dates with new documents are rewritten.
    """
    spark = docs.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{path.rstrip('/')}_staging")
    new = docs.withColumn("date", utc_date("end_ms")).checkpoint()
    stored = read_output(spark, path, DOCUMENT_FILES)
    kept = (stored.join(new.select("date").distinct(), "date", "left_semi")
            .join(new.select("id"), "id", "left_anti").select(new.columns))
    # Written aside first: the dates below are replaced while they would be read.
    (new.unionByName(kept.checkpoint()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))


def _read_documents_folder(spark: SparkSession, path: str) -> DataFrame:
    return read_output(spark, path, DOCUMENT_FILES).select(*documents.DOCUMENT_COLUMNS)


def _decoded_once(log: DataFrame, out: str) -> DataFrame:
    """The events of ``log``, decoded once into ``out/decoded``.

    Undecodable records go to ``out/quarantine``.
    """
    decoded = messages.decode_messages(log, LOG_KEEP)
    decoded = decoded.withColumn("status", F.when(F.col("reason").isNull(), "ok").otherwise("quarantine"))
    decoded.write.mode("overwrite").partitionBy("status").parquet(f"{out}/decoded")
    written = read_output(log.sparkSession, f"{out}/decoded", decoded.schema)
    (written.filter("status = 'quarantine'").select(*QUARANTINE_COLUMNS)
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    return written.filter("status = 'ok'").drop("reason", "bytes", "status")


def aggregate_log_windows(spark: SparkSession, root: str, minutes: int = 5,
                          out: str | None = None) -> DataFrame:
    """Batch aggregate: decode the log, mean speed per segment and window, documents.

    Undecodable records go to a quarantine folder; documents are written by
    window-end date with ids ``tmc_code-windowEndMillis``.
    """
    prepare(spark)
    folder = out or job_folder(spark, "aggregate_log_windows", root, str(minutes))
    events = _decoded_once(read_table(spark, root, "speed_log"), folder)
    write_documents(log_window_documents(events, minutes), f"{folder}/documents")
    return _read_documents_folder(spark, f"{folder}/documents")


def backfill_log(spark: SparkSession, log: DataFrame, out: str, minutes: int = 5,
                 delay_ms: int = 60_000) -> None:
    """Rebuild documents from an archived log, dropping what the live job dropped.

    The late rule is replayed in arrival (``seq``) order; open windows at the end are
    written too, as a batch rebuild sees them. Undecodable records go to
    ``out/quarantine``; documents to ``out/documents`` by window-end date, replacing
    earlier ones with the same ids.
    """
    prepare(spark)
    kept = lateness.mark_late(_decoded_once(log, out), minutes, delay_ms).filter(~F.col("late"))
    write_documents(log_window_documents(kept, minutes), f"{out}/documents")


def backfill_log_with_lateness(spark: SparkSession, root: str, minutes: int = 5,
                               delay_ms: int = 60_000, out: str | None = None) -> DataFrame:
    """Backfill over a data folder's log; returns the rebuilt documents."""
    prepare(spark)
    folder = out or job_folder(spark, "backfill_log_with_lateness", root, str(minutes))
    backfill_log(spark, read_table(spark, root, "speed_log"), folder, minutes, delay_ms)
    return _read_documents_folder(spark, f"{folder}/documents")


ARCHIVE_COLUMNS = ("seq", "partition", "offset", "log_time", "mid", "timestamp", "lon", "lat",
                   "speed", "tmc_code", "day")
QUARANTINE_COLUMNS = ("seq", "partition", "offset", "reason", "bytes")
ARCHIVE_SCHEMA = T.StructType([
    *[TABLE_SCHEMAS["speed_log"][c] for c in LOG_KEEP],
    *[f for f in EVENT.fields],
    T.StructField("reason", T.StringType()),
    T.StructField("bytes", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("day", T.DateType()),
])


def archive_log(spark: SparkSession, log_path: str | None, archive: str, checkpoint: str,
                trigger: str = AVAILABLE_NOW, wait: bool = True, on_error: str = "quarantine",
                log_format: str = "parquet", log_options: dict | None = None, max_files: int = BATCH_FILES):
    """Mirror the event log into a flat event table partitioned by event date.

    Streams the landed log and decodes every record once. Both outcomes go to one
    table partitioned by ``status`` and ``day``: ``status=ok`` holds
    the decoded events by event date, ``status=quarantine`` the undecodable records
    with their failure kind. Micro-batches appear whole and once, so reruns and
    restarts add nothing twice; ``on_error="fail"`` stops at the first undecodable
    record instead. Read it back with ``read_archive`` / ``read_archive_quarantine``,
    or as a stream with ``archive_events_stream``.

    ``log_format`` may also name a message broker's source, such as ``kafka``, with what it
    needs in ``log_options``; ``log_path`` is None then. The checkpoint keeps the position in
    each log partition.

    Log positions that an earlier micro-batch archived are not added again, whichever file
    they land in, also by a job that starts with another checkpoint. A ledger beside the
    archive names them in runs of offsets, so no archived event is read for that.
    """
    prepare(spark)
    check_on_error(on_error)
    stream = read_log_stream(spark, log_path, max_files, log_format, log_options)
    ledger = f"{archive.rstrip('/')}_ledger"

    def handle(batch: DataFrame, batch_id: int) -> None:
        producer = producer_of(spark, checkpoint)
        if not is_written(spark, archive, producer, batch_id):
            write_once(_archive_rows(_unarchived(batch, archive), on_error), archive, producer, batch_id, ("status", "day"))
        added = spark.read.schema(ARCHIVE_SCHEMA).parquet(batch_folder(archive, producer, batch_id))
        found = added.select("partition", "offset", (F.col("status") == "ok").alias("decodes"))
        write_once(positions.offset_runs(found), ledger, producer, batch_id)

    return run_foreach_batch(stream, handle, checkpoint, trigger, wait=wait)


def _unarchived(batch: DataFrame, archive: str) -> DataFrame:
    """Log records whose positions the archive's ledger doesn't have."""
    known = read_ledger(batch.sparkSession, archive)
    if known is None:
        return batch
    known = sized_broadcast(written_once(positions.covered(known).withColumnRenamed("partition", "_partition")))
    return batch.join(known, (F.col("partition") == F.col("_partition"))
                      & F.col("offset").between(F.col("first_offset"), F.col("last_offset")), "left_anti")


def _archive_rows(log: DataFrame, on_error: str) -> DataFrame:
    decoded = messages.decode_messages(log, LOG_KEEP)
    if on_error == "fail":
        failure = F.raise_error(F.concat(F.lit("log record "), F.col("seq").cast("string"),
                                         F.lit(" rejected: "), F.col("reason")))
        decoded = decoded.filter(F.coalesce(F.when(F.col("reason").isNotNull(), failure),
                                            F.lit(True)))
    return (decoded
            .withColumn("status", F.when(F.col("reason").isNull(), "ok").otherwise("quarantine"))
            .withColumn("day", utc_date("timestamp")))


def read_ledger(spark: SparkSession, archive: str) -> DataFrame | None:
    """Runs of archived and quarantined offsets per log partition; None without a ledger."""
    runs = read_written(spark, f"{archive.rstrip('/')}_ledger", POSITION_RUNS)
    return None if runs is None else positions.joined_runs(runs)


def log_position_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every position of the log as archived, quarantined or missing, in runs of offsets.

    Brings the archive of ``archive_log_to_table`` up to date first.
    """
    folder = out or job_folder(spark, "archive_log", root)
    archive_log(spark, table_path(root, "speed_log"), f"{folder}/archive", f"{folder}/checkpoint", AVAILABLE_NOW)
    ledger = read_ledger(spark, f"{folder}/archive")
    if ledger is None:
        return spark.createDataFrame([], POSITION_RUNS).select(*positions.RUN_COLUMNS)
    return positions.with_missing(ledger)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The decoded events of an archive (partition-pruned to ``status=ok``)."""
    return (spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
            .filter(F.col("status") == "ok").select(*ARCHIVE_COLUMNS))


def read_archive_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The undecodable records an archive set aside."""
    return (spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
            .filter(F.col("status") == "quarantine").select(*QUARANTINE_COLUMNS))


def archive_events_stream(spark: SparkSession, path: str) -> DataFrame:
    """The archive's decoded events as a stream of committed files (no decoding)."""
    return (spark.readStream.schema(ARCHIVE_SCHEMA).parquet(path)
            .filter(F.col("status") == "ok").select(*ARCHIVE_COLUMNS))


def archive_log_to_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the log archive once over what has landed and return the archive table."""
    folder = out or job_folder(spark, "archive_log", root)
    archive_log(spark, table_path(root, "speed_log"), f"{folder}/archive",
                f"{folder}/checkpoint", AVAILABLE_NOW)
    return read_archive(spark, f"{folder}/archive")


def archive_log_stream(spark: SparkSession, root: str, out: str | None = None,
                       trigger: str = AVAILABLE_NOW) -> DataFrame:
    """The continuous archive; with ``available_now`` it drains the backlog and stops."""
    folder = out or job_folder(spark, "archive_log_stream", root)
    query = archive_log(spark, table_path(root, "speed_log"), f"{folder}/archive",
                        f"{folder}/checkpoint", trigger)
    if trigger != AVAILABLE_NOW:
        return query
    return read_archive(spark, f"{folder}/archive")


def publish_readings(spark: SparkSession, readings_path: str, log: str, quarantine: str,
                     checkpoint: str, trigger: str = AVAILABLE_NOW, wait: bool = True,
                     log_format: str = "parquet", log_options: dict | None = None, max_files: int = BATCH_FILES):
    """Publish landed readings to the event log as binary records.

    Readings with a null event field go to ``quarantine``; the others are encoded and
    appended to ``log`` keyed by ``seq``. The checkpoint remembers consumed input and
    the log holds the published ``seq`` values, so reruns, restarts, other checkpoints and
    readings that land again in another file publish nothing twice. Other jobs may append
    to the same log.
    """
    prepare(spark)
    stream = read_path_stream(spark, readings_path, TABLE_SCHEMAS["speed_readings"], max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        producer, span = producer_of(spark, checkpoint), span_of(batch, "seq")
        invalid = unwritten(readings.invalid_readings(batch), read_written(spark, quarantine, INVALID_READINGS),
                            producer, batch_id, "seq", span)
        write_once(invalid, quarantine, producer, batch_id)
        append_events(readings.valid_readings(batch), log, "reading", "seq", "seq", span, producer, batch_id, log_format, log_options)

    return run_foreach_batch(stream, handle, checkpoint, trigger, wait=wait)


def publish_readings_to_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the publisher once over landed readings and return the log records."""
    folder = out or job_folder(spark, "publish_readings", root)
    publish_readings(spark, table_path(root, "speed_readings"), f"{folder}/log",
                     f"{folder}/quarantine", f"{folder}/checkpoint", AVAILABLE_NOW)
    return read_output(spark, f"{folder}/log", LOG_RECORDS).select(F.col("source_id").alias("seq"), "value")
