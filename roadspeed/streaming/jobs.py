"""Streaming window speeds, streaming de-duplication and late-drop replay.

Streams read landed tables as file streams with explicit schemas. Event time is the
payload's ``timestamp``; the watermark is the highest event time seen minus the delay,
shared by all segments. Window results are appended once their window has closed, to
exactly-once parquet sinks; rejected rows go to their own sink. Checkpoints hold the
source position and the operator state, so a stopped job resumes without losing or
repeating output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadspeed.functions.timefmt import window_end_ms
from roadspeed.functions.timefmt import utc_date
from roadspeed.operators import dedup, documents, messages, readings
from roadspeed.operators.windows import check_minutes, window_speeds
from roadspeed.plans.log import archive_events_stream, archive_log, publish_readings
from roadspeed.plans.snapshots import ingest_snapshots
from roadspeed.plans.readings import CLOSED_WINDOW_SPEEDS_SQL, DISTINCT_READINGS_SQL
from roadspeed.session import job_folder, prepare
from roadspeed.schemas import DOCUMENT_FILES, FIRST_READINGS, LOG_RECORDS, STORED_DOCUMENTS
from roadspeed.sources.tables import (FILE_FORMATS, TABLE_SCHEMAS, read_output, read_path_stream, read_table_stream,
                                       read_written, table_path)
from roadspeed.streaming.runner import AVAILABLE_NOW, BATCH_FILES, run_foreach_batch, run_to_files, write_batch

WINDOW_COLUMNS = ("tmc_code", "window_end", "speed", "n", "lat", "lon")
WINDOW_FILES = T.StructType([
    T.StructField("tmc_code", T.IntegerType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("speed", T.DoubleType()), T.StructField("n", T.LongType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])
CURRENT_SPEEDS = T.StructType([*WINDOW_FILES.fields, T.StructField("version", T.LongType()),
                               T.StructField("slot", T.IntegerType())])


def with_event_time(events: DataFrame, delay: str = "60 seconds") -> DataFrame:
    """Event time from the epoch-ms ``timestamp``, with the shared watermark."""
    return (events.withColumn("event_time", F.timestamp_millis("timestamp"))
            .withWatermark("event_time", delay))


def stream_window_speeds(events: DataFrame, minutes: int = 5, delay: str = "60 seconds",
                         order: str = "seq") -> DataFrame:
    """Mean speed per segment and closed window of an event stream.

    Append mode emits a window once, when the watermark passes its end; its state is
    then freed. Partial aggregates keep state constant per open window.
    """
    minutes = check_minutes(minutes)
    return (with_event_time(events, delay)
            .groupBy("tmc_code", F.window("event_time", f"{minutes} minutes"))
            .agg(F.avg("speed").alias("speed"), F.count("*").alias("n"),
                 F.min_by("lat", order).alias("lat"), F.min_by("lon", order).alias("lon"))
            .select("tmc_code", F.col("window.end").alias("window_end"), "speed", "n", "lat",
                    "lon"))


# A single backlog micro-batch emits exactly the windows the watermark has closed.
READINGS_STREAM_WINDOWS_SQL = CLOSED_WINDOW_SPEEDS_SQL


def readings_stream_windows(spark: SparkSession, root: str, minutes: int = 5,
                            trigger: str = AVAILABLE_NOW, out: str | None = None) -> DataFrame:
    """Stream landed readings into closed-window speeds; invalid readings quarantined."""
    prepare(spark)
    folder = out or job_folder(spark, "readings_stream_windows", root, str(minutes))
    stream = read_table_stream(spark, root, "speed_readings")
    quarantine = run_to_files(readings.invalid_readings(stream), f"{folder}/quarantine",
                              f"{folder}/checkpoint-quarantine", trigger, wait=False)
    result = run_to_files(stream_window_speeds(readings.valid_readings(stream), minutes),
                          f"{folder}/windows", f"{folder}/checkpoint-windows", trigger,
                          wait=False)
    if trigger != AVAILABLE_NOW:
        return result
    quarantine.awaitTermination()
    result.awaitTermination()
    return read_output(spark, f"{folder}/windows", WINDOW_FILES).select(*WINDOW_COLUMNS)


def aggregate_archive(spark: SparkSession, archive: str, out: str, checkpoint: str,
                      minutes: int = 5, delay: str = "60 seconds",
                      trigger: str = "60 seconds", wait: bool = True, by_position: bool = False):
    """Stream an archive's decoded events into speed documents of closed windows.

    ``by_position`` takes a window's location from the event appended first, ties by log
    partition and offset, instead of the lowest ``seq``, which a broker's messages lack.

    Documents (ids ``<code>-<end ms>``) are appended to ``out`` by window-end date
    once the watermark has closed their window; nothing is decoded again.
    """
    prepare(spark)
    events = archive_events_stream(spark, archive)
    if by_position:
        events = events.withColumn("seq", F.struct("log_time", "partition", "offset"))
    docs = (documents.to_documents(stream_window_speeds(events, minutes, delay))
            .withColumn("date", utc_date("end_ms")))
    return run_to_files(docs, out, checkpoint, trigger, partition_by=("date",), wait=wait)


def _make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, so that a stream can watch it before anything is written there."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def aggregate_log(spark: SparkSession, log_path: str | None, out: str, archive: str,
                  checkpoint: str, minutes: int = 5, delay: str = "60 seconds",
                  trigger: str = "60 seconds", wait: bool = True, max_files: int | None = None,
                  log_format: str = "parquet", log_options: dict | None = None):
    """Stream the event log into speed documents of closed windows.

    Two chained exactly-once streams: the archive decodes each record once and
    quarantines undecodable ones; the window aggregation reads the archive's
    committed events. ``log_format`` and ``log_options`` are those of ``archive_log``, so the
    log may be a message broker's. Returns the (archive, documents) queries.
    """
    _make_folder(spark, archive)
    archived = archive_log(spark, log_path, archive, f"{checkpoint}/archive", trigger,
                           wait=wait, max_files=max_files, log_format=log_format, log_options=log_options)
    result = aggregate_archive(spark, archive, out, f"{checkpoint}/documents", minutes, delay,
                               trigger, wait=wait, by_position=log_format not in FILE_FORMATS)
    return archived, result


def aggregate_log_stream(spark: SparkSession, root: str, minutes: int = 5,
                         trigger: str = AVAILABLE_NOW, out: str | None = None) -> DataFrame:
    """The streaming aggregate over a data folder's log; ``available_now`` drains the
    backlog, stops and returns the documents emitted so far."""
    folder = out or job_folder(spark, "aggregate_log_stream", root, str(minutes))
    queries = aggregate_log(spark, table_path(root, "speed_log"), f"{folder}/documents",
                            f"{folder}/archive", f"{folder}/checkpoint", minutes,
                            trigger=trigger)
    if trigger != AVAILABLE_NOW:
        return queries
    return (read_output(spark, f"{folder}/documents", DOCUMENT_FILES)
            .select(*documents.DOCUMENT_COLUMNS))


def current_speeds(spark: SparkSession, archive: str, table: str, checkpoint: str, minutes: int = 5,
                   delay: str = "60 seconds", trigger: str = "60 seconds", wait: bool = True):
    """Keep one row per segment with its newest closed window, from an archive's events.

    Each micro-batch merges its closed windows into the rows left by the one before. Two
    slots take turns, so a replayed batch finds the earlier state and old ones take no room.
    """
    prepare(spark)
    closed = stream_window_speeds(archive_events_stream(spark, archive), minutes, delay)

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = read_output(spark, table, CURRENT_SPEEDS).filter(
            (F.col("slot") != batch_id % 2) & (F.col("version") < batch_id))
        newest = (before.select(*WINDOW_COLUMNS).unionByName(batch.select(*WINDOW_COLUMNS))
                  .groupBy("tmc_code").agg(F.max(F.struct(*WINDOW_COLUMNS[1:])).alias("w"))
                  .select("tmc_code", "w.*"))
        (newest.withColumn("version", F.lit(batch_id).cast("long")).withColumn("slot", F.lit(batch_id % 2))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(table))

    return run_foreach_batch(closed, handle, checkpoint, trigger, wait=wait)


def read_current_speeds(spark: SparkSession, table: str) -> DataFrame:
    """The newest closed window of every segment."""
    rows = read_output(spark, table, CURRENT_SPEEDS)
    return rows.filter(F.col("version") == rows.agg(F.max("version")).scalar()).select(*WINDOW_COLUMNS)


def current_segment_speeds(spark: SparkSession, root: str, trigger: str = AVAILABLE_NOW,
                           out: str | None = None) -> DataFrame:
    """Live map over a data folder's log: the newest closed window of every segment.

    Undecodable records are set aside in the archive that the windows are read from.
    """
    folder = out or job_folder(spark, "current_segment_speeds", root)
    archive = f"{folder}/archive"
    _make_folder(spark, archive)
    archived = archive_log(spark, table_path(root, "speed_log"), archive, f"{folder}/checkpoint/archive", trigger,
                           max_files=None)
    query = current_speeds(spark, archive, f"{folder}/speeds", f"{folder}/checkpoint/speeds", trigger=trigger)
    if trigger != AVAILABLE_NOW:
        return archived, query
    return read_current_speeds(spark, f"{folder}/speeds")


def index_snapshot_log(spark: SparkSession, log: str, index: str, archive: str, checkpoint: str,
                       log_format: str = "parquet", log_options: dict | None = None,
                       index_format: str = "parquet", index_options: dict | None = None, minutes: int = 5,
                       delay: str = "60 seconds", trigger: str = "60 seconds", wait: bool = True):
    """Stream the log that snapshot ingest writes into speed documents of closed windows.

    Records are decoded once into ``archive``, with undecodable ones set aside under
    ``status=quarantine``. ``log`` and ``index`` may have any file format that Spark
    streams from and to.
    """
    prepare(spark)
    for folder in (log, archive):
        _make_folder(spark, folder)
    stream = read_path_stream(spark, log, LOG_RECORDS, None, log_format, log_options)
    decoded = (messages.decode_messages(stream, ("seq",))
               .withColumn("status", F.when(F.col("reason").isNull(), "ok").otherwise("quarantine")))
    archived = run_to_files(decoded, archive, f"{checkpoint}/archive", trigger, partition_by=("status",), wait=wait)
    events = read_path_stream(spark, archive, decoded.schema).filter("status = 'ok'")
    docs = documents.to_documents(stream_window_speeds(events, minutes, delay))
    result = run_to_files(docs.select(*documents.DOCUMENT_COLUMNS), index, f"{checkpoint}/documents", trigger,
                          wait=wait, format=index_format, options=index_options)
    return archived, result


def live_ingest_to_index(spark: SparkSession, root: str, log_format: str = "orc", log_options: dict | None = None,
                         index_format: str = "json", index_options: dict | None = None,
                         trigger: str = AVAILABLE_NOW, out: str | None = None) -> DataFrame:
    """Both live jobs linked: snapshots stream into the log, the log into the speed index.

    With ``available_now`` each job drains its backlog and the index is read back.
    """
    folder = out or job_folder(spark, "live_ingest_to_index", root, log_format, index_format)
    log, index = f"{folder}/log", f"{folder}/index"
    ingest = ingest_snapshots(spark, table_path(root, "flow_snapshots"), table_path(root, "tmc_locations"), log,
                              f"{folder}/quarantine", f"{folder}/checkpoint/ingest", trigger,
                              log_format=log_format, log_options=log_options)
    queries = index_snapshot_log(spark, log, index, f"{folder}/archive", f"{folder}/checkpoint", log_format,
                                 log_options, index_format, index_options, trigger=trigger)
    if trigger != AVAILABLE_NOW:
        return ingest, *queries
    return read_output(spark, index, STORED_DOCUMENTS, index_format, index_options)


COUNTED_DOCUMENTS = T.StructType([*DOCUMENT_FILES.fields, T.StructField("n", T.LongType())])


def shared_log_to_index(spark: SparkSession, root: str, minutes: int = 5, out: str | None = None) -> DataFrame:
    """Snapshot ingest and the reading publisher write to one log, which becomes documents.

    Every event of both producers counts, late ones too. Each producer resumes where it
    stopped, and one that starts anew adds nothing twice. ``n`` is a document's events.
    """
    folder = out or job_folder(spark, "shared_log_to_index", root, str(minutes))
    log = f"{folder}/log"
    ingest_snapshots(spark, table_path(root, "flow_snapshots"), table_path(root, "tmc_locations"), log,
                     f"{folder}/rejected", f"{folder}/checkpoint/ingest", AVAILABLE_NOW)
    publish_readings(spark, table_path(root, "speed_readings"), log, f"{folder}/invalid", f"{folder}/checkpoint/publish")
    events = messages.decoded_events(read_output(spark, log, LOG_RECORDS), ("seq",))
    found = window_speeds(events, minutes)
    docs = documents.to_documents(found, "n").withColumn("date", utc_date("end_ms"))
    docs.write.mode("overwrite").partitionBy("date").parquet(f"{folder}/index")
    return read_output(spark, f"{folder}/index", COUNTED_DOCUMENTS).select(*documents.DOCUMENT_COLUMNS, "n")


DISTINCT_COLUMNS = ("seq", "mid", "timestamp", "lon", "lat", "speed", "tmc_code", "arrived_at")


def stream_distinct(events: DataFrame, delay: str = "60 seconds") -> DataFrame:
    """First arrival per identity with Spark's streaming de-duplication operator.

    The event time is part of the identity, so an identity's state is freed once the
    watermark passes it. Within one micro-batch Spark keeps the copy it meets first;
    ``distinct_reading_stream`` picks the lowest ``seq`` exactly instead.
    """
    return (with_event_time(events, delay)
            .dropDuplicates(["mid", "tmc_code", "timestamp", "event_time"])
            .select(*DISTINCT_COLUMNS))


def distinct_reading_stream(spark: SparkSession, landing: str, out: str, quarantine: str,
                            checkpoint: str, delay_ms: int = 60_000,
                            trigger: str = AVAILABLE_NOW, wait: bool = True):
    """Append each identity's earliest-arrived reading once, as readings land.

    Per micro-batch: the lowest-``seq`` reading of every identity in the batch (a hash
    aggregate, so a large group of copies is reduced map-side), minus readings behind
    the watermark the earlier batches left (highest event time seen minus the delay),
    minus identities earlier batches already emitted. Only emitted rows still inside
    the watermark can match, so that lookup reads just the day partitions the
    watermark covers. Output and marks are written per batch id, so a replayed batch
    sees the same history and replaces its own output.
    """
    prepare(spark)
    stream = read_path_stream(spark, landing, TABLE_SCHEMAS["speed_readings"])
    marks = f"{out}/marks"
    emitted = f"{out}/readings"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(readings.invalid_readings(batch), quarantine, batch_id)
            valid = readings.valid_readings(batch)
            firsts = dedup.distinct_readings(valid)
            prior = _prior_mark(spark, marks, batch_id)
            if prior is not None:
                mark = prior - delay_ms
                firsts = firsts.filter(F.col("timestamp") >= mark)
                seen = _emitted_since(spark, emitted, batch_id, mark)
                if seen is not None:
                    firsts = firsts.join(seen, list(dedup.IDENTITY), "left_anti")
            _write_mark(valid, prior, marks, batch_id)
            write_batch(firsts.withColumn("day", utc_date("timestamp")), emitted, batch_id,
                        ("day",))
        finally:
            batch.unpersist()

    return run_foreach_batch(stream, handle, checkpoint, trigger, wait=wait)


def _emitted_since(spark: SparkSession, emitted: str, batch_id: int, mark_ms: int):
    rows = read_written(spark, emitted, FIRST_READINGS)
    if rows is None:
        return None
    first_day = F.date_from_unix_date(F.lit(mark_ms // 86_400_000).cast("int"))
    return (rows.filter((F.col("day") >= first_day) & (F.col("batch") < batch_id)
                        & (F.col("timestamp") >= mark_ms))
            .select(*dedup.IDENTITY))


# Over a single backlog micro-batch every identity's first arrival is emitted.
STREAM_DISTINCT_READINGS_SQL = DISTINCT_READINGS_SQL


def stream_distinct_readings(spark: SparkSession, root: str, trigger: str = AVAILABLE_NOW,
                             out: str | None = None) -> DataFrame:
    """Streaming de-duplication of landed readings; invalid readings quarantined."""
    folder = out or job_folder(spark, "stream_distinct_readings", root)
    query = distinct_reading_stream(spark, table_path(root, "speed_readings"), folder,
                                    f"{folder}/quarantine", f"{folder}/checkpoint",
                                    trigger=trigger)
    if trigger != AVAILABLE_NOW:
        return query
    return read_output(spark, f"{folder}/readings", FIRST_READINGS).select(*DISTINCT_COLUMNS)


def stream_late_drop_counts(spark: SparkSession, root: str, trigger: str = AVAILABLE_NOW,
                            out: str | None = None) -> DataFrame:
    """Readings a window stream over a data folder drops as late, per segment and window.

    Files count in the order in which they landed. Nothing is late in the first one, so a
    folder landed as a single file gives no rows.
    """
    folder = out or job_folder(spark, "stream_late_drop_counts", root)
    query = count_late_drops(spark, table_path(root, "speed_readings"), folder, f"{folder}/checkpoint",
                             trigger=trigger, by_file=True)
    return read_late_drops(spark, folder) if trigger == AVAILABLE_NOW else query


def count_late_drops(spark: SparkSession, landing: str, out: str, checkpoint: str,
                     minutes: int = 5, delay_ms: int = 60_000, trigger: str = "60 seconds",
                     wait: bool = True, max_files: int = BATCH_FILES, by_file: bool = False):
    """Live counter of the readings a window stream over ``landing`` drops as late.

    Every micro-batch records the highest event time so far in ``out/marks``; its rows are
    checked against the watermark the earlier batches left (their highest event time
    minus the delay), as the window aggregation does, and the late ones are counted
    per segment and window into ``out/counts``. Both are written per batch id, so a
    replayed batch sees the same earlier marks and replaces its own output.

    With ``by_file`` the watermark also moves on after each file, as if every file were a
    micro-batch, though up to ``max_files`` are read at once. Files count by modification
    time, then path.
    """
    prepare(spark)
    minutes = check_minutes(minutes)
    stream = read_path_stream(spark, landing, TABLE_SCHEMAS["speed_readings"], max_files)
    marks, counts = f"{out}/marks", f"{out}/counts"
    landed = F.struct("_metadata.file_modification_time", "_metadata.file_path") if by_file else F.lit(0)
    valid = readings.valid_readings(stream.withColumn("landed", landed)).select("landed", "tmc_code", "timestamp")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # All readings of a window that landed together are late, or none is.
        windows = (batch.groupBy("landed", "tmc_code", window_end_ms("timestamp", minutes).alias("end_ms"))
                   .agg(F.count("*").alias("dropped"), F.max("timestamp").alias("timestamp")).persist())
        try:
            prior = _prior_mark(spark, marks, batch_id)
            _write_mark(windows, prior, marks, batch_id)
            earlier = Window.orderBy("landed").rowsBetween(Window.unboundedPreceding, -1)
            files = windows.groupBy("landed").agg(F.max("timestamp").alias("latest"))  # at most ``max_files`` rows
            before = files.select("landed", F.greatest(F.max("latest").over(earlier), F.lit(prior).cast("long")).alias("before"))
            late = windows.join(F.broadcast(before), "landed").filter(F.col("end_ms") <= F.col("before") - delay_ms)
            write_batch(late.groupBy("tmc_code", "end_ms").agg(F.sum("dropped").alias("dropped")), counts, batch_id)
        finally:
            windows.unpersist()

    return run_foreach_batch(valid, handle, checkpoint, trigger, wait=wait)


def _prior_mark(spark: SparkSession, marks: str, batch_id: int):
    """Highest event time of all batches before ``batch_id`` (None for the first).

    Every batch stores the running maximum, and micro-batch ids are consecutive, so
    this reads the one tiny folder of the previous batch, however long the stream ran.
    """
    if batch_id == 0:
        return None
    row = read_output(spark, f"{marks}/batch={batch_id - 1}", "max_event_ms long").first()
    if row is not None:
        return row["max_event_ms"]
    marked = read_output(spark, marks, "max_event_ms long, batch long")
    return marked.filter(F.col("batch") < batch_id).agg(F.max("max_event_ms")).first()[0]


def _write_mark(valid: DataFrame, prior, marks: str, batch_id: int) -> None:
    running = F.max("timestamp") if prior is None else F.greatest(F.max("timestamp"), F.lit(prior))
    write_batch(valid.agg(running.cast("long").alias("max_event_ms")), marks, batch_id)


def read_late_drops(spark: SparkSession, out: str) -> DataFrame:
    """Totals of a live counter: readings dropped per segment and window."""
    counts = read_output(spark, f"{out}/counts", "tmc_code int, end_ms long, dropped long, batch long")
    return (counts.groupBy("tmc_code", "end_ms").agg(F.sum("dropped").alias("dropped"))
            .select("tmc_code", F.timestamp_millis("end_ms").alias("window_end"), "dropped"))
