"""Landed tables of a traffic data folder, read with their explicit schemas.

A data folder holds one parquet table per name (a file or a folder of files):
``tmc_locations``, ``flow_snapshots``, ``speed_readings``, ``speed_log`` and
``speed_index``. Reads are lazy, so filters and column choices reach the parquet scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed import schemas

TABLE_SCHEMAS = {
    "tmc_locations": schemas.TMC_LOCATIONS,
    "flow_snapshots": schemas.FLOW_SNAPSHOTS,
    "speed_readings": schemas.SPEED_READINGS,
    "speed_log": schemas.SPEED_LOG,
    "speed_index": schemas.SPEED_INDEX,
}


# File streams skip files much older than the newest one unless told otherwise, which
# would lose backfills and copies that keep their dates.
ANY_AGE = "36500d"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; columns are cast to the declared schema."""
    df = spark.read.parquet(table_path(root, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def stream_path(path: str) -> str:
    """A path a file stream can watch.

    A folder is watched as it is; a single landed file becomes a one-file glob, since
    file streams list folders or patterns, not bare files.
    """
    if "://" not in path and os.path.isfile(path):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a file stream with its explicit schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(table_path(root, name)))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when its input has fewer splits.

    A table landed as one large file yields a single task per row group, which then
    parses or decodes alone. When the scan has fewer partitions than the default
    parallelism, a round-robin repartition spreads the CPU-heavy steps that follow; a
    scan that is already split widely is left alone, so large inputs pay nothing.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_path_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                     format: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a landing folder, file or glob pattern as a file stream."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(format).options(**(options or {})).load(stream_path(path))


#: Formats that are files below a path; any other is a source with options of its own.
FILE_FORMATS = ("parquet", "orc", "json", "avro")


def read_log_stream(spark: SparkSession, path: str | None, max_files_per_trigger: int | None = None,
                    format: str = "parquet", options: dict | None = None) -> DataFrame:
    """The event log as a stream, from files or from a message broker.

    A broker's source gets neither a schema nor a path. It must supply ``partition``,
    ``offset``, ``timestamp`` (of appending) and ``value``, as Spark's Kafka source does;
    its messages have no ``seq``.
    """
    if format in FILE_FORMATS:
        return read_path_stream(spark, path, schemas.SPEED_LOG, max_files_per_trigger, format, options)
    messages = spark.readStream.format(format).options(**(options or {})).load()
    return messages.select(F.lit(None).cast("long").alias("seq"), "partition", "offset", F.col("timestamp").alias("log_time"), "value")


def read_response_stream(spark: SparkSession, folder: str, id_pattern: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of raw responses, one file each, as a stream of snapshots.

    ``id_pattern`` finds the snapshot id in a file's path (its first group). Files
    carry neither a status nor a fetch time. Spark skips files of
    zero bytes.
    """
    columns = "path string, modificationTime timestamp, length long, content binary"
    files = read_path_stream(spark, folder, columns, max_files_per_trigger, "binaryFile", {"recursiveFileLookup": "true"})
    path = F.col("path")
    given = {"snapshot_id": F.regexp_extract(path, id_pattern, 1).try_cast("long"), "source_file": path,
             "http_status": F.lit(200), "body": F.col("content").cast("string")}
    return files.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in schemas.FLOW_SNAPSHOTS.fields])


def read_written(spark: SparkSession, path: str, schema, format: str = "parquet",
                 options: dict | None = None) -> DataFrame | None:
    """A job's output table read with its schema; None when nothing is written yet."""
    try:
        return spark.read.schema(schema).format(format).options(**(options or {})).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_output(spark: SparkSession, path: str, schema, format: str = "parquet",
                options: dict | None = None) -> DataFrame:
    """A job's output table read with its schema; empty when nothing is written yet."""
    found = read_written(spark, path, schema, format, options)
    return spark.createDataFrame([], schema) if found is None else found
