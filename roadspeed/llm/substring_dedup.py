"""Remove every byte covered by a long string that also starts anywhere else.

All strings of ``length`` bytes of all texts are compared, in shards of suffix arrays.
What brings equal strings into one shard is their least gram: the one of their short
substrings with the smallest hash. Neighbouring strings with one least gram make up a
stretch, and stretches are grouped by that gram's hash.

Equal stretches are merged first, which settles them: each of their strings starts
elsewhere too. Where a gram has stretches that differ, or one that holds it again, a
suffix array by induced sorting finds the equal strings in them. Stretches of a gram too
frequent for one shard are dealt into several, and strings left without a match there
are matched between shards by their digest.

Texts are kept in compressed blocks, so that a join moves few bytes.

Rows: a null text is an empty one. Repeated rows count as documents of their own, so
they lose all text of at least ``length`` bytes. Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.llm.common import cut_lineage, new_folder, slices
from roadspeed.llm.suffix_array import common_prefixes, suffix_array

#: Longest gram, in bytes; a power of two.
GRAM = 64
#: Strings whose least grams are looked for at once, and at most in one stretch.
PART_STARTS, STRETCH_STARTS = 1 << 22, 1 << 15
#: Bytes of one shard's suffix array, and stretches of one gram in a shard.
SHARD_BYTES, GROUP_ROWS = 2 << 20, 6_000
#: A byte that no UTF-8 text has; it ends the stretches of a shard.
END = 255
#: Bits of a place that number a block's stretches; the others number the block.
PLACE_BITS = 24

_RANDOM = np.random.default_rng(3).integers(0, 2 ** 64, 256, dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes (a power of two) from each position on."""
    hashes, width, factor = _RANDOM[data], 1, _FACTOR
    while width < size:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor * factor % 2 ** 64
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(_FACTOR)
    return hashes ^ (hashes >> np.uint64(32))


def least_grams(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``length`` bytes its least gram's hash and place in ``data``."""
    size = 1
    while 4 * size <= length and size < GRAM:
        size *= 2
    hashes, span = gram_hashes(data, size), length - size + 1
    low = np.uint64(24)
    least = (hashes >> low << low) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    at = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    return hashes[at], at


def stretches(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Runs of strings with one least gram, none across the end of a text.

    One row each: first and last start, the gram's hash, and whether the gram stands at
    different places of the run. Only then can two of its strings be equal.
    """
    found = [np.empty((0, 4), np.int64)]
    for begin in range(0, len(data) - length + 1, PART_STARTS):
        part = data[begin:begin + PART_STARTS + length - 1]
        hashes, at = least_grams(part, length)
        text_end = ends[np.searchsorted(ends, np.arange(begin, begin + len(hashes)), side="right")]
        own = np.flatnonzero(np.arange(begin + length, begin + length + len(hashes)) <= text_end)
        if not len(own):
            continue
        hashes, at = hashes[own], at[own]
        cut = np.r_[True, (hashes[1:] != hashes[:-1]) | (np.diff(own) != 1)]
        place = np.arange(len(own))
        cut |= (place - np.maximum.accumulate(np.where(cut, place, 0))) % STRETCH_STARTS == 0
        first = np.flatnonzero(cut)
        last = np.r_[first[1:], len(own)] - 1
        found.append(np.column_stack([own[first] + begin, own[last] + begin, hashes[first].view(np.int64), at[first] != at[last]]))
    return np.concatenate(found)


def digests(data: bytes, first: Iterable[int], end: Iterable[int]) -> np.ndarray:
    """128-bit digests of slices, as two BIGINT columns."""
    view = memoryview(data)
    joined = b"".join([xxhash.xxh3_128_digest(view[a:b]) for a, b in zip(first, end)])
    return np.frombuffer(joined, "<i8").reshape(-1, 2)


def _blocks(docs: DataFrame, length: int) -> DataFrame:
    """Texts in compressed blocks, each with its stretches."""
    schema = ("block long, doc_ids array<long>, ends array<long>, data binary, firsts array<long>, lasts array<long>, "
              "grams array<long>, again array<boolean>, digests_a array<long>, digests_b array<long>")

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, number = zstandard.ZstdCompressor(level=3), TaskContext.get().partitionId() << 19
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in part.column("text")]
                data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
                found = stretches(np.frombuffer(data, np.uint8), ends, length)
                sums = digests(data, found[:, 0].tolist(), (found[:, 1] + length).tolist())
                columns = [[number], [part.column("doc_id").to_pylist()], [ends], [pack.compress(data)],
                           *([c] for c in (found[:, 0], found[:, 1], found[:, 2], found[:, 3] > 0, sums[:, 0], sums[:, 1]))]
                types = [pa.int64(), *[pa.list_(pa.int64())] * 2, pa.binary(), *[pa.list_(pa.int64())] * 3,
                         pa.list_(pa.bool_()), *[pa.list_(pa.int64())] * 2]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 names=[f.split()[0] for f in schema.split(", ")])
                number += 1

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, schema)


def repeated_strings(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Strings of ``length`` bytes that start more than once in ``texts``, by suffix array.

    Returns, for each string's start: number of its text, place there, whether it has a
    match, and whether it is the first of its equals in order.
    """
    data = np.frombuffer(b"".join(t + b"\xff" for t in texts), np.uint8)
    order = suffix_array(data.astype(np.int64) + 1)
    before, common = common_prefixes(data, order, END)
    matched = common >= length
    first = ~matched
    matched[before[matched]] = True
    sizes = np.array([len(t) + 1 for t in texts])
    number = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = place + length < sizes[number]
    return number[whole], place[whole], matched[whole], first[whole]


def _runs(number: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring places of one text joined: its number, first and last place."""
    cut = np.flatnonzero(np.r_[True, (np.diff(number) != 0) | (np.diff(place) != 1)][:len(number)])
    last = np.r_[cut[1:], len(number)][:len(cut)] - 1
    return number[cut], place[cut], place[last]


def repeated_places(blocks: DataFrame, length: int) -> DataFrame:
    """Starts of repeated strings as (``block``, ``first``, ``last``) runs."""
    spark = blocks.sparkSession
    found = blocks.select("block", F.posexplode(F.arrays_zip("grams", "again", "digests_a", "digests_b"))).select(
        (F.shiftleft("block", PLACE_BITS) + F.col("pos")).alias("place"), "col.*")
    key = ["digests_a", "digests_b"]
    kinds = cut_lineage(found.groupBy("grams", *key).agg(F.count("*").alias("copies"), F.min("place").alias("place"),
                                                         F.max("again").alias("again")))
    shared = kinds.groupBy("grams").agg(F.count("*").alias("kinds"), F.max("again").alias("any_again")).where("kinds > 1 or any_again")
    compared = (kinds.join(shared, "grams").withColumn("chunks", F.ceil(F.col("kinds") / GROUP_ROWS))
                .withColumn("chunk", F.pmod("digests_a", "chunks")))
    compared = cut_lineage(compared.select("place", (F.col("chunks") > 1).alias("dealt"), F.xxhash64("grams", "chunk").alias("shard")))
    shards = max(1, compared.count() * (length + length // 2) // SHARD_BYTES)
    wanted = (compared.groupBy(F.shiftright("place", PLACE_BITS).alias("block"))
              .agg(F.collect_list(F.struct((F.col("place").bitwiseAND((1 << PLACE_BITS) - 1)).cast("int").alias("at"), "dealt",
                                           F.pmod("shard", F.lit(shards)).cast("int").alias("shard"))).alias("wanted")))

    def cut_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for block, data, firsts, lasts, wanted in zip(*(batch.column(c) for c in ("block", "data", "firsts", "lasts", "wanted"))):
                text, wanted = unpack.decompress(data.as_buffer()), pa.array(wanted.values)
                at = wanted.field("at").to_numpy()
                first, end = firsts.values.to_numpy()[at], lasts.values.to_numpy()[at] + length
                yield pa.RecordBatch.from_arrays(
                    [pa.array((block.as_py() << PLACE_BITS) + at.astype(np.int64)), wanted.field("shard"), wanted.field("dealt"),
                     pa.array([text[a:b] for a, b in zip(first.tolist(), end.tolist())], pa.binary())],
                    names=["place", "shard", "dealt", "text"])

    def compare(table: pa.Table) -> pa.Table:
        """Runs of matched strings; of dealt stretches also the digest of each different string."""
        places, dealt = table.column("place").to_numpy(), table.column("dealt").to_numpy()
        texts = [t.as_buffer().to_pybytes() for t in table.column("text")]
        number, place, matched, first = repeated_strings(texts, length)
        own, low, high = _runs(number[matched], place[matched])
        left = np.flatnonzero(dealt[number] & first)
        sums = np.concatenate([np.empty((0, 2), np.int64), *(
            digests(texts[n], [p], [p + length]) for n, p in zip(number[left].tolist(), place[left].tolist()))])
        none = pa.nulls(len(own), pa.int64())
        return pa.concat_tables([
            pa.table({"place": places[own], "low": low, "high": high, "a": none, "b": none}),
            pa.table({"place": places[number[left]], "low": place[left], "high": place[left], "a": sums[:, 0], "b": sums[:, 1]})])

    parts = blocks.select("block", "data", "firsts", "lasts").join(wanted, "block").mapInArrow(
        cut_out, "place long, shard int, dealt boolean, text binary")
    runs = cut_lineage(parts.groupBy("shard").applyInArrow(compare, "place long, low long, high long, a long, b long"))
    between = runs.where("a is not null")
    again = between.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    matched = runs.where("a is null").select("place", "low", "high").unionByName(
        between.join(again, ["a", "b"]).select("place", "low", "high"))
    matched = matched.groupBy("place").agg(F.collect_list(F.struct("low", "high")).alias("runs"))
    # A kind with copies is repeated as a whole; of others only the runs found.
    settled = kinds.join(matched, "place", "left").where("copies > 1 or runs is not null").select(
        *key, F.when(F.col("copies") == 1, F.col("runs")).alias("runs"))
    return found.select("place", *key).join(settled, key).select(
        F.shiftright("place", PLACE_BITS).alias("block"), F.col("place").bitwiseAND((1 << PLACE_BITS) - 1).cast("int").alias("at"), "runs")


def without_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every document without the bytes of strings that also start elsewhere.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (BIGINT pairs ``first`` and ``end``, the
    largest possible runs, as byte offsets) and ``kept``, the remaining bytes (BINARY: a
    cut may part a character).
    """
    if length < 2:
        raise ValueError(f"length must be at least 2, got {length}")
    spark = docs.sparkSession
    path = new_folder(spark, "blocks")
    _blocks(docs, length).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.parquet(path)
    places = repeated_places(blocks, length).groupBy("block").agg(F.collect_list(F.struct("at", "runs")).alias("repeats"))
    schema = "doc_id long, n_bytes long, removed array<struct<first: long, end: long>>, kept binary"

    def cleaned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in range(batch.num_rows):
                ids, ends, data, firsts, lasts, repeats = (batch.column(c)[row] for c in ("doc_ids", "ends", "data", "firsts", "lasts", "repeats"))
                text, ends = unpack.decompress(data.as_buffer()), ends.values.to_numpy()
                change = np.zeros(len(text) + 1, np.int64)
                if repeats.is_valid:
                    at, runs = pa.array(repeats.values).flatten()
                    first, last = firsts.values.to_numpy()[at.to_numpy()], lasts.values.to_numpy()[at.to_numpy()]
                    whole = runs.is_null().to_numpy(zero_copy_only=False)
                    low, high = runs.flatten().flatten()
                    shift = np.repeat(first, np.where(whole, 0, runs.value_lengths().fill_null(0).to_numpy()))
                    np.add.at(change, np.r_[first[whole], shift + low.to_numpy()], 1)
                    np.add.at(change, np.r_[last[whole], shift + high.to_numpy()] + length, -1)
                yield _documents(ids.values, ends, text, np.cumsum(change)[:-1] > 0)

    return blocks.select("block", "doc_ids", "ends", "data", "firsts", "lasts").join(places, "block", "left").mapInArrow(cleaned, schema)


def _documents(ids: pa.Array, ends: np.ndarray, text: bytes, covered: np.ndarray) -> pa.RecordBatch:
    """The documents of a block, without the covered bytes."""
    begins = np.r_[0, ends[:-1]]
    edge = np.zeros(len(text) + 1, bool)
    edge[ends], edge[0] = True, True
    first = np.flatnonzero(covered & (edge[:-1] | ~np.r_[False, covered[:-1]]))
    end = np.flatnonzero(covered & (edge[1:] | ~np.r_[covered[1:], False])) + 1
    document = np.searchsorted(ends, first, side="right")
    counts = np.bincount(document, minlength=len(ends))
    removed = pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(counts)], pa.int32()),
        pa.StructArray.from_arrays([pa.array(first - begins[document]), pa.array(end - begins[document])], names=["first", "end"]))
    kept = np.frombuffer(text, np.uint8)[~covered].tobytes()
    left = np.r_[0, np.cumsum(~covered)]
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(ends - begins), removed, pa.array([kept[a:b] for a, b in zip(left[begins].tolist(), left[ends].tolist())], pa.binary())],
        names=["doc_id", "n_bytes", "removed", "kept"])
