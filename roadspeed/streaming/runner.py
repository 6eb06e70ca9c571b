"""Running streaming jobs and writing their micro-batches exactly once.

Every job here is a Structured Streaming query with its own checkpoint. Run with
``trigger="available_now"`` it is a batch job that processes what has landed since its
last run and stops; run with a processing-time trigger it keeps going. Either way the
checkpoint records which input has been consumed, so reruns and restarts do not
consume anything twice.
"""

from __future__ import annotations

import json
import time
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadspeed.operators import messages
from roadspeed.schemas import LOG_RECORDS
from roadspeed.session import written_once
from roadspeed.sources.tables import read_written

AVAILABLE_NOW = "available_now"

# Files of one micro-batch of the jobs that handle rows one by one, so that a long
# backlog is worked off in parts.
BATCH_FILES = 1000
# A raw response is a file of some KB. A micro-batch costs seconds whatever it holds, so it takes many of them.
BATCH_RESPONSES = 100_000


def with_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    """``available_now`` drains the backlog and stops; otherwise a processing interval."""
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def producer_of(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark keeps in a job's checkpoint.

    It stays the same across restarts, and a job that starts with another checkpoint has
    another one, so what one run wrote is never taken for another run's output.
    """
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def unwritten(df: DataFrame, written: DataFrame | None, producer: str, batch_id: int, key: str,
              span: tuple, written_key: str | None = None) -> DataFrame:
    """Rows of a micro-batch whose ``key`` isn't in ``written`` yet.

    Input that lands again in another file, or that a run with another checkpoint wrote,
    thus adds nothing. Only keys in ``span`` (the batch's least and greatest) are looked
    up, and the batch's own output from a broken run is not.
    """
    if written is None or span[0] is None:
        return df
    own = (F.col("producer") == producer) & (F.col("batch") == batch_id)
    found = F.col(written_key or key)
    earlier = written.filter(~own & found.between(*span)).select(found.alias(key)).distinct()
    return df.join(earlier, key, "left_anti").select(df.columns)


def span_of(df: DataFrame, key: str) -> tuple:
    """The least and greatest ``key`` of a micro-batch."""
    return tuple(df.agg(F.min(key), F.max(key)).first())


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by=(), format: str = "parquet",
                options: dict | None = None) -> None:
    """Write one micro-batch so that replaying the batch replaces its own output.

    The batch id is the innermost partition column and only the partitions being
    written are replaced (dynamic overwrite), so earlier batches stay and a retried
    batch does not leave duplicates. Files appear only when the write commits. Outer
    partition columns (such as a date) come first, so readers that filter on them list
    only the matching folders. Only one job with one checkpoint may write to ``path``.
    """
    (df.withColumn("batch", F.lit(int(batch_id)).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by, "batch").format(format).options(**(options or {})).save(path))


def _file_system(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def batch_folder(path: str, producer: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/producer={producer}/batch={batch_id}"


def is_written(spark: SparkSession, path: str, producer: str, batch_id: int) -> bool:
    """Whether ``write_once`` has finished for this batch."""
    files, folder = _file_system(spark, batch_folder(path, producer, batch_id))
    return files.exists(folder)


def write_once(df: DataFrame, path: str, producer: str, batch_id: int, partition_by=(), format: str = "parquet",
               options: dict | None = None) -> None:
    """Add a micro-batch to a table that several jobs, or runs with other checkpoints, share.

    The batch is written aside and then renamed to a folder of its own, so readers see all
    of it or nothing, and a replayed batch that was finished is left as it is.
    """
    spark = df.sparkSession
    if is_written(spark, path, producer, batch_id):
        return
    aside = f"{path.rstrip('/')}/_unfinished/{producer}-{batch_id}"
    df.write.mode("overwrite").partitionBy(*partition_by).format(format).options(**(options or {})).save(aside)
    files, folder = _file_system(spark, batch_folder(path, producer, batch_id))
    files.mkdirs(folder.getParent())
    if not files.rename(_file_system(spark, aside)[1], folder):
        raise OSError(f"can't rename {aside} to {folder.toString()}")


def append_events(events: DataFrame, log: str, source: str, key: str, order: str, span: tuple, producer: str,
                  batch_id: int, format: str = "parquet", options: dict | None = None) -> None:
    """Encode the events of a micro-batch and append them to the event log, once each.

    ``source`` and the column ``key`` name what an event was made from; events whose
    source the log already has are left out. ``order`` ranks the events. A producer is a
    partition of the log, with offsets that follow each other from 0. ``seq`` rises with
    the time of appending, in microseconds; producers that append at the same moment may
    share a value.
    """
    spark = events.sparkSession
    if is_written(spark, log, producer, batch_id):
        return
    written = read_written(spark, log, LOG_RECORDS, format, options)
    same = None if written is None else written.filter(F.col("source") == source)
    new = unwritten(events, same, producer, batch_id, key, span, "source_id")
    ranked = new.repartitionByRange(order).sortWithinPartitions(order)
    # Written once: a record keeps its place, and isn't encoded again for the counts below.
    records = written_once(messages.encode_events(ranked, keep=(key,)).withColumn("at", F.monotonically_increasing_id()))
    task = F.shiftright("at", 33)
    before = F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = records.groupBy(task.alias("task")).agg(F.count("*").alias("n"))  # one row per task
    tasks = tasks.select("task", F.coalesce(before, F.lit(0)).alias("before"))
    place = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)
    first, now = _next_offset(written, producer, batch_id), time.time_ns() // 1000
    rows = records.join(F.broadcast(tasks), task == F.col("task")).select(
        (now + place).alias("seq"), F.lit(int(producer[:8], 16) & 0x7FFFFFFF).alias("partition"), (first + place).alias("offset"),
        F.timestamp_micros(F.lit(now)).alias("log_time"), "value", F.lit(source).alias("source"), F.col(key).alias("source_id"))
    write_once(rows, log, producer, batch_id, (), format, options)


def _next_offset(written: DataFrame | None, producer: str, batch_id: int) -> int:
    """The offset after a producer's last record before ``batch_id``."""
    if written is None or batch_id == 0:
        return 0
    own = written.filter((F.col("producer") == producer) & (F.col("batch") < batch_id))
    # The batch before nearly always has records; only then is one folder enough.
    last = own.filter(F.col("batch") == batch_id - 1).agg(F.max("offset")).first()[0]
    last = own.agg(F.max("offset")).first()[0] if last is None else last
    return 0 if last is None else last + 1


def run_foreach_batch(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                      checkpoint: str, trigger: str, name: str | None = None,
                      wait: bool = True) -> StreamingQuery:
    """Start ``stream`` with ``handle(batch_df, batch_id)`` per micro-batch."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = with_trigger(writer, trigger).start()
    if wait and trigger == AVAILABLE_NOW:
        query.awaitTermination()
    return query


def run_to_files(stream: DataFrame, path: str, checkpoint: str, trigger: str,
                 output_mode: str = "append", partition_by=(), wait: bool = True, format: str = "parquet",
                 options: dict | None = None) -> StreamingQuery:
    """Start ``stream`` into a file sink (exactly once through its own log)."""
    writer = (stream.writeStream.format(format).options(**(options or {})).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).option("path", path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = with_trigger(writer, trigger).start()
    if wait and trigger == AVAILABLE_NOW:
        query.awaitTermination()
    return query


ON_ERROR = ("quarantine", "fail")


def check_on_error(on_error: str) -> str:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")
    return on_error


def fail_on_first(rejected: DataFrame, what: str, key: str) -> None:
    """Raise for the first rejected row, naming it and its reason (``on_error="fail"``)."""
    first = rejected.limit(1).collect()
    if first:
        row = first[0]
        raise ValueError(f"{what} {row[key]} rejected: {row['reason']}")
