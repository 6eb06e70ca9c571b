"""Helpers shared by the training-data operators: lineage cuts, checked broadcasts,
size-bounded Arrow batches and connected components."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of two or three numbers that may be broadcast (some tens of MB once hashed).
BROADCAST_ROWS = 500_000


def shared_folder(spark: SparkSession) -> str:
    """The session's folder below ``spark.checkpoint.dir``, which all executors share.

    Only a local session may go without that setting; it gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder in the shared folder that nothing has used yet."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and go on from there.

    A lost executor then costs a re-read, not a recomputation.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def sized(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow, already computed ``df`` for broadcast if a count proves it small."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slices(batch: pa.RecordBatch, text: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes in column ``text``.

    A longer text is a run of its own, so memory follows the longest text, not the
    number of rows in a batch.
    """
    start = held = 0
    for i, value in enumerate(batch.column(text)):
        own = value.as_buffer().size if value.is_valid else 0
        if i > start and held + own > size:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += own
    if batch.num_rows > start:
        yield batch.slice(start)


def _state(df: DataFrame) -> tuple:
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first())


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph as (``node``, ``root``) rows.

    ``links`` has two BIGINT columns; ``root`` is a component's smallest node and every
    linked node gets one row. Alternates the large-star and small-star steps until
    nothing changes: each step sends every node's larger (or smaller) neighbours to its
    smallest one, so a chain halves per round and a hub's links are reduced by hash
    aggregation before they move. Links never reach the driver.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = cut_lineage(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = cut_lineage(small.select("e.*").where("a != b").distinct())
        state, before = _state(edges), state
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
