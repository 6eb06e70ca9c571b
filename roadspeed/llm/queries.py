"""The training-data operators applied to the tables of a data folder.

Each function takes the session and the folder, reads one whole table and returns one
row per input row or found item.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.llm import (alignment, language, line_dedup, mixing, packing, pii, search, simhash, substring_dedup,
                           vector_dedup, warc, whitening)
from roadspeed.llm.common import cut_lineage, new_folder

SEQUENCE_TOKENS = 2048


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def default_tokenizer() -> str:
    """The tokenizer file that the folder in ``TOKENIZER_DIR`` holds for packing."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in 2048-token training sequences."""
    docs = _read(spark, folder, "documents")
    pieces = packing.token_pieces(docs, default_tokenizer(), SEQUENCE_TOKENS)
    # The ids' checksum stands in for the ids, which then needn't be shuffled.
    narrow = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(narrow, SEQUENCE_TOKENS, packing.packers_for(docs))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_read(spark, folder, "documents"), words=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one already has."""
    docs = line_dedup.without_repeated_blocks(_read(spark, folder, "documents"))
    return docs.select("doc_id", "text", F.col("repeats.blocks").alias("deleted"),
                       F.col("repeats.partners").alias("earlier_doc_ids"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated and shuffled so that large sources don't crowd out small ones."""
    return mixing.mix_sources(_read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, from its text, its declared language and its source."""
    return language.identify_languages(_read(spark, folder, "documents"), "doc_id", F.col("text"),
                                       declared=language.known_code(F.col("lang")), host=F.col("source"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each web page, from its text, markup, host and address suffix."""
    host = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([A-Za-z]{2,8})", 1))
    text = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>", " "), r"<[^>]*>", " ")
    return language.identify_languages(_read(spark, folder, "pages"), "page_id", text, declared=language.known_code(declared),
                                       host=F.nullif(host, F.lit("")), suffix=F.nullif(F.regexp_extract(host, r"\.([A-Za-z]+)$", 1), F.lit("")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, by inner product of scaled vectors."""
    rows = _read(spark, folder, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), search.scaled(F.col("embedding"), 1024).alias("vector"))
    return search.top_k(rows.where("id % 100 = 0"), rows, 10).withColumnRenamed("id", "vec_id")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of 0.9 or more; one of a group is kept."""
    rows = _read(spark, folder, "embeddings").select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    found = vector_dedup.near_duplicates(rows, 0.9).withColumnRenamed("id", "vec_id")
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and places, and a digest of the patterns' finds."""
    found = pii.find_personal_data(_read(spark, folder, "documents"))
    by_pattern = F.filter("spans", lambda s: s["pattern"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, pii.KINDS), F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read these back, and list what they hold.

    Damaged parts that the reader skips are listed in the folder ``gaps`` beside the archives.
    """
    path = new_folder(spark, "archives")
    warc.write_archives(_read(spark, folder, "pages"), f"{path}/files")
    return _archived(spark, f"{path}/files", f"{path}/gaps")


def _archived(spark: SparkSession, path: str, gaps: str) -> DataFrame:
    number = r"<urn:page:(-?[0-9]+)>"
    found = cut_lineage(warc.read_archives(spark, path).drop("payload"))
    found.where("error is not null").select("file", "offset", "length", "error").write.parquet(gaps)
    return found.where("error is null").select(
        F.regexp_extract("record_id", number, 1).try_cast("long").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"), "payload_digest", F.col("type").alias("record_type"),
        F.regexp_extract("refers_to", number, 1).try_cast("long").alias("refers_to"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 400-byte strings that also start elsewhere."""
    found = substring_dedup.without_repeated_strings(_read(spark, folder, "documents"), 400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["first"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary meet in every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.align_tokenizers(_read(spark, folder, "documents"), *files)[0]


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector in whole steps of 1/64, on the 16 whitened principal components.

    Vectors with entries that are null, not finite or of 2^40 and more are left out.
    """
    rows = _read(spark, folder, "embeddings").where("forall(embedding, x -> coalesce(abs(x) < 1099511627776, false))")
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")).cast("long") + 1_000_000)
    return whitening.whiten(rows.select(F.col("vec_id").cast("long").alias("id"), steps.alias("vector")), 16).withColumnRenamed("id", "vec_id")
