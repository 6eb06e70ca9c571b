"""Near-duplicate texts by SimHash, found with covering locality-sensitive hashing.

A text's 64-bit fingerprint holds, per bit, the majority over the hashes of its word
shingles. Two fingerprints link when at most ``radius`` bits differ. To find all such
pairs without comparing everything, each fingerprint is hashed under 2^(radius+1) - 1
bit masks. Every bit carries a nonzero label of radius+1 bits, and mask ``v`` keeps the
bits whose label has an odd product with ``v``. The labels of any ``radius`` differing
bits leave at least one ``v`` orthogonal to all of them, so that mask drops exactly
those bits: every pair within the radius shares a bucket in some table, always.

Equal fingerprints are merged first, so copies cost nothing further. A bucket that is
still large is covered again over the bits its mask left free, which splits it without
losing a pair.

Rows: null and empty texts have no words and fingerprint zero, linked like any other.
Rows that repeat a ``doc_id`` are reported once each, in the component of their own
text. Columns other than ``doc_id`` and ``text`` play no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.llm.common import components, cut_lineage, shuffle_partitions, sized, slices

BITS = 64
#: Distinct fingerprints that one task compares with each other.
BUCKET_ROWS = 4096


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """The unsigned 64-bit SimHash of a whole text over ``words``-word shingles."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)]
    width = min(words, len(tokens))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], seed) for s, e in zip(starts, ends[width - 1:])),
                         np.uint64, len(tokens) - width + 1)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(``doc_id``, ``fingerprint``) per row; the fingerprint's bits as a BIGINT."""
    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                prints = np.array([fingerprint(t.as_py(), words) for t in part.column("text")], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints.view(np.int64))],
                                                 names=["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(each, "doc_id long, fingerprint long")


def covering_masks(free: Sequence[int], radius: int, fixed: int = 0) -> list[int]:
    """Masks over the ``free`` bits, added to the ``fixed`` ones, that cover ``radius``.

    Any two values that agree on ``fixed`` and differ in at most ``radius`` free bits
    agree under at least one of the masks.
    """
    labels = 2 ** (radius + 1)
    return [fixed | sum(1 << bit for i, bit in enumerate(free) if ((i % (labels - 1) + 1) & v).bit_count() % 2)
            for v in range(1, labels)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _near(a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= radius


def bucket_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join each connected group of one bucket's fingerprints to one of them."""
    n = len(values)
    near = np.empty((n, n), bool)
    for i in range(0, n, 256):
        near[i:i + 256] = _near(values[i:i + 256, None], values[None, :], radius)
    group = np.arange(n)
    while True:
        lowest = np.array([group[row].min() for row in near])
        lowest = np.minimum(lowest, lowest[lowest])
        if (lowest == group).all():
            return [(int(values[i]), int(values[g])) for i, g in enumerate(group) if i != g]
        group = lowest


def _near_in_buckets(buckets: DataFrame, radius: int) -> DataFrame:
    """Links within each (mask, key) bucket; the buckets are read in sorted streams."""
    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            found: list[tuple[int, int]] = []
            if len(rows):
                new = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
                starts, ends = np.r_[0, new], np.r_[new, len(rows)]
                value = np.ascontiguousarray(rows[:, 2])
                pairs = starts[ends - starts == 2]
                pairs = pairs[_near(value[pairs], value[pairs + 1], radius)]
                found = list(zip(value[pairs].tolist(), value[pairs + 1].tolist()))
                for s, e in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
                    found += bucket_links(value[s:e], radius)
            a, b = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            rows = np.concatenate([held, np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])])
            if not len(rows):
                continue
            last = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
            cut = last[-1] + 1 if len(last) else 0
            yield links(rows[:cut])
            held = rows[cut:]
        yield links(held)

    spread = buckets.repartition(shuffle_partitions(buckets.sparkSession), "mask", "key")
    return spread.sortWithinPartitions("mask", "key").select("mask", "key", "value").mapInArrow(each, "a long, b long")


def near_fingerprints(values: DataFrame, radius: int = 3, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct BIGINTs ``value`` within ``radius`` bits.

    Not every pair is returned, but any two values within the radius are connected.
    """
    def covered(rows: DataFrame, fixed: list[int]) -> DataFrame:
        """Rows (``mask``, ``value``) under masks that cover what each of the ``fixed`` left free."""
        finer = [(_signed(m), [_signed(x) for x in covering_masks([i for i in range(BITS) if not m >> i & 1], radius, m)])
                 for m in fixed]
        finer = rows.sparkSession.createDataFrame(finer, "mask long, finer array<long>")
        return (rows.join(F.broadcast(finer), "mask").select("value", F.explode("finer").alias("mask"))
                .select("mask", F.col("mask").bitwiseAND(F.col("value")).alias("key"), "value"))

    buckets, links = covered(values.withColumn("mask", F.lit(0).cast("long")), [0]), None
    while True:
        large = cut_lineage(buckets.groupBy("mask", "key").count().where(F.col("count") > bucket_rows).drop("count"))
        masks = [r.mask % 2 ** BITS for r in large.select("mask").distinct().collect()]  # a few per round of covering
        if masks:
            large = sized(large)
            again = cut_lineage(buckets.join(large, ["mask", "key"], "left_semi"))
            buckets = buckets.join(large, ["mask", "key"], "left_anti")
        found = _near_in_buckets(buckets, radius)
        links = found if links is None else links.unionByName(found)
        if not masks:
            return links
        # A finer mask includes the bits fixed so far, so buckets of different origin stay apart.
        buckets = covered(again, masks)


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """Group the rows of ``docs`` whose fingerprints are connected within ``radius`` bits.

    Returns ``doc_id``, ``fingerprint`` (BIGINT bits) and ``component_id``, the smallest
    ``doc_id`` reachable over links, for every row.
    """
    prints = cut_lineage(fingerprints(docs, words))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(near_fingerprints(distinct.select(F.col("fingerprint").alias("value")), radius))
    linked = distinct.join(roots, F.col("fingerprint") == F.col("node"))
    named = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = (distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").join(named, "root", "left")
                .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")))
    return prints.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
