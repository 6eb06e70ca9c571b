"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept and applies one operator of
``roadspeed.llm``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.llm import language, line_dedup, mixing, packing, simhash
from roadspeed.llm.common import cut_lineage, new_folder, sized
from roadspeed.llm.queries import SEQUENCE_TOKENS, default_tokenizer


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``__row_key`` of each row's own, since several rows may share a ``doc_id``.

    Written once, so that a row has the same key whenever it is read.
    """
    path = new_folder(docs.sparkSession, "numbered")
    docs.withColumn("__row_key", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` without those whose ``__row_key`` is in ``keys``, which move if they are few."""
    return rows.join(sized(cut_lineage(keys)), "__row_key", "left_anti").drop("__row_key")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: no letters, or no language that stands out."""
    rows = _numbered(docs)
    found = language.identify_languages(rows, "__row_key", F.col("text"), declared=language.known_code(F.col("lang")), host=F.col("source"))
    return _without(rows, found.where("not accepted").select("__row_key"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete blocks that earlier documents have, and documents of which nothing is left."""
    found = line_dedup.without_repeated_blocks(docs)
    return (found.where("repeats is null or trim(text) != ''")
            .withColumn("n_chars", F.when(F.col("repeats").isNull(), F.col("n_chars"))
                        .otherwise(F.length("text").cast("long"))).select(docs.columns))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    rows = _numbered(docs)
    found = simhash.near_duplicates(rows.select(F.col("__row_key").alias("doc_id"), "text"), words=3, radius=3)
    found = cut_lineage(found.select(F.col("doc_id").alias("__row_key"), "component_id").join(rows.select("__row_key", "doc_id"), "__row_key"))
    kept = (found.groupBy("component_id").agg(F.min(F.struct("doc_id", "__row_key")).alias("kept"), F.count("*").alias("size"))
            .where("size > 1").select("component_id", F.col("kept.__row_key").alias("kept")))
    return _without(rows, found.join(sized(cut_lineage(kept)), "component_id").where("__row_key != kept").select("__row_key"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and shuffle documents so that sources reach their target shares."""
    return mixing.mix_sources(docs).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return packing.pack_documents(docs, default_tokenizer(), SEQUENCE_TOKENS)


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", without_near_copies),
    ("mixing sources to target weights", mixed),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each one's output is written."""
    docs, folder = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
