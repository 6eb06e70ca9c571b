"""Delete from each document the blocks of lines that an earlier document already has.

Documents that overlap are found through the hashes of the lines they share, and each
line meets only the earliest document that holds it, so a line in a third of all
documents costs a third of all rows and never a pair of them. There is no upper limit
on how common a line may be, since that would lose passages that many documents share.
The earliest document may have the lines of a passage in another order. Each pair of
neighbouring lines therefore also meets the earliest document that holds the pair.

A line of several sentences is taken apart, so that a copied passage is found also
where a word of its line differs or where it stands within a longer line. Each sentence
is hashed alone, however short, so what stands before a passage doesn't matter.

Most lines stand in one document only. A bitmap of the hashes that several documents
have sorts these out early; what it lets through by chance is dropped by exact counts.

A document is then aligned with each of its partners as patience diff does: lines that
stand once in either are anchors, and the longest run of anchors in the same order in
both is kept. Lines around the anchors that match in step join them. Neighbouring
aligned lines form blocks, which are deleted from the later document: whole lines from
``min_words`` words on, and parts of lines from ``min_part_words`` words on, so that a
stock sentence isn't cut out of running text.

Rows: null texts stay null, empty ones empty, and blank lines neither match nor end a
block. What stays of a text is unchanged but for line ends after it. Among documents with the same text the smallest ``doc_id`` keeps it. Rows that
repeat a ``doc_id`` lose the same places. Columns other than ``doc_id`` and
``text`` pass through.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspeed.llm.common import cut_lineage, new_folder, shuffle_partitions, sized, slices

MIN_WORDS, MIN_PART_WORDS = 8, 20
#: Lines that stand more often than this are looked up apart from the others.
COMMON = 10_000
#: Bits of the map of repeated hashes; a multiple of 64.
MARKS = 1 << 26
#: Rows of the table of changed documents, which is broadcast; each holds 64 bits.
ID_CELLS = 1 << 18
#: Bits of ``edges``: the part starts its line, the part ends it.
STARTS, ENDS = 1, 2
#: Marks that end a sentence before a space, and those that do without one.
SPACED_MARKS = ".!?", "\u061f\u06d4\u0964\u0965"
UNSPACED_MARK = re.compile("[\u3002\uff01\uff1f\uff61\uff0e\u104b\u17d4\u0f0d]++[\u300d\u300f\u201d\u2019\uff09\u3011\u300b]*+")
#: Characters of scripts without spaces between words, of which about two or four make a word.
IDEOGRAPHS = re.compile("[\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]+")
UNSPACED_LETTERS = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff]+")


def word_count(text: str) -> int:
    """Words of a stripped text; where a script has no spaces, estimated from its characters."""
    words = text.count(" ") + 1
    if text.isascii():
        return words
    characters = 2 * sum(map(len, IDEOGRAPHS.findall(text))) + sum(map(len, UNSPACED_LETTERS.findall(text)))
    return words + max(0, characters // 4 - 1)


def parts(text: str) -> list[list[int]]:
    """A text's lines and their sentences: start, end, edges, hash and words.

    Blank parts are left out; ends are exclusive and include white space that follows.
    """
    text = text.replace("\0", " ").replace("\n", "\n\0")
    for mark in SPACED_MARKS[0] if text.isascii() else "".join(SPACED_MARKS):
        text = text.replace(f"{mark} ", f"{mark} \0")
    if not text.isascii():
        text = UNSPACED_MARK.sub("\\g<0>\0", text)
    found: list[list[int]] = []
    at, edge = 0, STARTS
    for part in text.split("\0"):
        plain = part.strip()
        if plain:
            found.append([at, at + len(part), edge, xxhash.xxh64_intdigest(plain.encode()), word_count(plain)])
            edge = 0
        elif edge != STARTS:
            found[-1][1] = at + len(part)
        if part.endswith("\n"):
            edge = STARTS
            if found:
                found[-1][2] |= ENDS
        at += len(part)
    if found:
        found[-1][2] |= ENDS
    return found


def _lines(docs: DataFrame) -> DataFrame:
    """The parts of all documents; written once.

    ``place`` is a part's number in the document, ``pair`` a hash of it and the next one.
    """
    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "place", "start", "end", "edges", "hash", "words"]
        factor = np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            for some in slices(batch, "text", 1 << 20):
                rows = [(doc, i, *part) for doc, text in zip(some.column("doc_id").to_pylist(), some.column("text"))
                        for i, part in enumerate(parts(text.as_py()))]
                columns = [np.array(c, np.uint64).view(np.int64) if n == "hash" else np.array(c, np.int64)
                           for n, c in zip(names, zip(*rows))] or [np.empty(0, np.int64)] * len(names)
                place, own = columns[1], columns[5].view(np.uint64)
                pair = own * factor + np.r_[own[1:], own[:1]]
                last = np.r_[place[1:], place[:1]] != place + 1
                yield pa.RecordBatch.from_arrays([*[pa.array(c) for c in columns], pa.array(pair.view(np.int64), mask=last)],
                                                 names=[*names, "pair"])

    path = new_folder(docs.sparkSession, "lines")
    docs.where("text is not null").mapInArrow(
        each, "doc_id long, place long, start long, end long, edges long, hash long, words long, pair long"
    ).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _repeated(lines: DataFrame) -> DataFrame:
    """All ``lines`` that several documents have, and few others; written once."""
    bit = F.pmod("hash", F.lit(MARKS))
    marks = (lines.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("last > first")
             .select(F.floor(bit / 64).alias("cell"), F.expr(f"shiftleft(1L, cast(pmod(hash, {MARKS}) % 64 as int))").alias("bit"))
             .groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow())
    cells = np.zeros(MARKS // 64, np.int64)
    cells[marks.column("cell").to_numpy()] = marks.column("bits").to_numpy()
    seen = cells.astype("<i8").view(np.uint8)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("hash").to_numpy() % MARKS
            yield batch.filter(pa.array((seen[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)))

    # Smaller than a checkpoint, whose rows aren't compressed.
    path = new_folder(lines.sparkSession, "repeated")
    lines.mapInArrow(each, lines.schema).write.option("compression", "zstd").parquet(path)
    return lines.sparkSession.read.parquet(path)


def in_order(places: np.ndarray) -> np.ndarray:
    """Indexes of a longest strictly rising subsequence (patience sorting)."""
    if (places[1:] > places[:-1]).all():
        return np.arange(len(places))
    tops: list[int] = []
    at: list[int] = []
    before = [-1] * len(places)
    for i, p in enumerate(places.tolist()):
        pile = bisect_left(tops, p)
        before[i] = at[pile - 1] if pile else -1
        tops[pile:pile + 1], at[pile:pile + 1] = [p], [i]
    chain, i = [], at[-1]
    while i >= 0:
        chain.append(i)
        i = before[i]
    return np.array(chain[::-1])


def aligned(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Patience diff of matching lines: which pairs (``own[i]``, ``other[i]``) align.

    ``own`` rises and may repeat nothing; ``other`` repeats where the later document
    holds a line more than once. Anchors are lines matched once. A repeated line aligns
    if it continues the block before or after it in step.
    """
    if (other[1:] > other[:-1]).all():
        return np.ones(len(own), bool)
    _, first, times = np.unique(other, return_index=True, return_counts=True)
    anchors = np.sort(first[times == 1])
    keep = np.zeros(len(own), bool)
    if len(anchors):
        keep[anchors[in_order(other[anchors])]] = True
    elif len(own):
        keep[in_order(other)] = True
    step = (np.diff(own) == 1) & (np.diff(other) == 1)
    for i in np.flatnonzero(step):
        keep[i + 1] |= keep[i]
    for i in np.flatnonzero(step)[::-1]:
        keep[i] |= keep[i + 1]
    return keep


def _deleted(run: np.ndarray, min_words: int, min_part_words: int) -> np.ndarray:
    """What goes of a block with columns start, end, edges and words: all, its whole lines or nothing."""
    if run[:, 3].sum() >= min_part_words:
        return run
    starts, ends = np.flatnonzero(run[:, 2] & STARTS), np.flatnonzero(run[:, 2] & ENDS)
    lines = run[starts[0]:ends[-1] + 1] if len(starts) and len(ends) else run[:0]
    return lines if lines[:, 3].sum() >= min_words else run[:0]


def _blocks(doc: np.ndarray, min_words: int, min_part_words: int) -> list[tuple[int, int]]:
    """(start, end) of every block to delete from one document.

    ``doc`` has columns partner, pair (1 if the row is about a line and the next one),
    place, partner's place, start, end, edges and words, sorted by the first three.
    """
    new = np.r_[True, (doc[1:, :2] != doc[:-1, :2]).any(axis=1)]
    starts, ends = np.flatnonzero(new), np.r_[np.flatnonzero(new)[1:], len(doc)]
    keep = np.ones(len(doc), bool)
    for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
        keep[s:e] = aligned(doc[s:e, 2], doc[s:e, 3])
    places = np.concatenate([doc[keep, 2], doc[keep & (doc[:, 1] == 1), 2] + 1])
    # Both lines of a pair also have a row of their own.
    lines = doc[doc[:, 1] == 0]
    rows = lines[np.unique(lines[:, 2], return_index=True)[1]]
    rows = rows[np.isin(rows[:, 2], places)]
    starts = np.flatnonzero(np.diff(rows[:, 2], prepend=-2) != 1)
    enough = np.add.reduceat(rows[:, 7], starts) >= min(min_words, min_part_words)
    gone = [_deleted(rows[s:e, 4:], min_words, min_part_words)
            for s, e in zip(starts[enough], np.r_[starts[1:], len(rows)][enough])]
    return [(int(x[0, 0]), int(x[-1, 1])) for x in gone if len(x)]


def repeated_blocks(docs: DataFrame, min_words: int = MIN_WORDS, min_part_words: int = MIN_PART_WORDS) -> DataFrame:
    """(``doc_id``, ``blocks``, ``partners``) for each document that repeats earlier ones.

    ``blocks`` lists where what repeats starts and ends, in code points with the end
    exclusive; ``partners`` the earlier documents that share lines with it.
    """
    lines = _repeated(_lines(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))))
    keyed = lines.select("*", F.posexplode(F.array("hash", "pair")).alias("paired", "key")).where("key is not null").drop("hash", "pair")
    holders = (keyed.groupBy("key")
               .agg(F.min("doc_id").alias("partner"), F.min_by("place", "doc_id").alias("there"),
                    F.max("doc_id").alias("last"), F.count("*").alias("times")).where("last > partner").drop("last"))
    holders = cut_lineage(holders)
    # The rows of a very common line stay where they are instead of meeting in one task.
    common, others = sized(holders.where(F.col("times") > COMMON)), holders.where(F.col("times") <= COMMON)
    shared = (keyed.join(common, "key").unionByName(keyed.join(common, "key", "left_anti").join(others, "key"))
              .where("doc_id > partner"))

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 9), np.int64)

        def found(rows: np.ndarray) -> pa.RecordBatch:
            out = []
            for doc in np.split(rows, np.flatnonzero(np.diff(rows[:, 0])) + 1) if len(rows) else []:
                if doc[:, 8].sum() >= min_words and (blocks := _blocks(doc[:, 1:], min_words, min_part_words)):
                    out.append((int(doc[0, 0]), [{"start": a, "end": b} for a, b in blocks],
                                np.unique(doc[:, 1]).tolist()))
            ids, blocks, partners = zip(*out) if out else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()),
                 pa.array(blocks, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(partners, pa.list_(pa.int64()))], names=["doc_id", "blocks", "partners"])

        for batch in batches:
            rows = np.concatenate([held, np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])])
            cut = np.searchsorted(rows[:, 0], rows[-1, 0]) if len(rows) else 0
            yield found(rows[:cut])
            held = rows[cut:]
        yield found(held)

    return (shared.repartition(shuffle_partitions(docs.sparkSession), "doc_id")
            .sortWithinPartitions("doc_id", "partner", "paired", "place", "there")
            .select("doc_id", "partner", F.col("paired").cast("long"), "place", "there", "start", "end", "edges", "words")
            .mapInArrow(each, "doc_id long, blocks array<struct<start:int,end:int>>, partners array<long>"))


def without_repeated_blocks(docs: DataFrame, min_words: int = MIN_WORDS, min_part_words: int = MIN_PART_WORDS) -> DataFrame:
    """``docs`` with repeated blocks deleted from ``text``.

    Adds ``repeats``: null where nothing was deleted, else the ``blocks`` and
    ``partners`` of ``repeated_blocks`` (an input column of that name is replaced).
    """
    repeats = cut_lineage(repeated_blocks(docs, min_words, min_part_words).select(
        F.col("doc_id").alias("__repeats_of"), F.struct("blocks", "partners").alias("repeats")))
    # What stays: the text before the first block, between blocks, and after the last.
    blocks, whole = F.col("repeats.blocks"), F.col("text")
    starts = F.concat(F.array(F.lit(0)), F.transform(blocks, lambda b: b["end"]))
    ends = F.concat(F.transform(blocks, lambda b: b["start"]), F.array(F.length(whole)))
    stay = F.zip_with(starts, ends, lambda s, e: F.substr(whole, s + 1, e - s))
    text = F.when(F.col("repeats").isNull(), F.col("text")).otherwise(F.rtrim(F.array_join(stay, ""), F.lit("\n")))
    kept = docs.drop("repeats")
    changed = _marked(kept, repeats.select("__repeats_of"))
    same = changed.where("not __marked").withColumn("repeats", F.lit(None).cast(repeats.schema["repeats"].dataType))
    found = changed.where("__marked").join(repeats, F.col("doc_id") == F.col("__repeats_of"), "left").withColumn("text", text)
    return same.select(*kept.columns, "repeats").unionByName(found.select(*kept.columns, "repeats"))


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with ``__marked``: true for all whose ``doc_id`` is in ``ids``, and few others.

    The others then needn't be shuffled to find that out. A table of bits by hashed id, of at
    most ``ID_CELLS`` rows, tells them apart; if there are too many ids for it, more documents
    are marked than need be.
    """
    def bit(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(64 * ID_CELLS))

    def mask(column: str) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), (bit(column) % 64).cast("int"))

    bits = (ids.select(F.floor(bit("__repeats_of") / 64).alias("__cell"), mask("__repeats_of").alias("__bit"))
            .groupBy("__cell").agg(F.bit_or("__bit").alias("__bits")))
    return (docs.withColumn("__cell", F.floor(bit("doc_id") / 64)).join(F.broadcast(bits), "__cell", "left")
            .withColumn("__marked", F.coalesce(F.col("__bits").bitwiseAND(mask("doc_id")) != 0, F.lit(False))))
