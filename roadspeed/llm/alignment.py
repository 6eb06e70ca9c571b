"""Which tokens of two tokenizers cover the same bytes, in every text of a corpus.

Both tokenizers cut a text into tokens. Where tokens of both end at the same byte, a
group ends. Tokens that overlap are linked, and links are counted over all texts, which
shows what ids of one vocabulary correspond to in the other.

Token lists stay in Arrow: lists are flattened next to their parents' numbers, running
sums of token lengths give the ends within each text, and a hash join on (text, end)
brings both tokenizers' ends together. ``Table.group_by`` counts the linked ids of a
block of texts; Spark adds up the blocks' counts and sends each block the totals of its
own pairs, so no task holds all pairs.

Neither tokenizer joins what stands on both sides of a single space. Texts are cut there,
and a piece that a block holds many times is aligned once. Texts with other white space
next to a space are aligned whole.

Rows: a null or empty text, and one that either tokenizer doesn't give back byte for byte,
has no tokens; its counts are 0 and its digest is empty. Repeated rows count each.
Columns other than ``doc_id`` and ``text`` play no part.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.llm.common import cut_lineage, new_folder, slices

#: Bytes of text in one block; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
#: White space where cutting at spaces would change tokens.
JOINED_SPACE = re.compile(r"\s\s|^\s|\s$|▁")


class Pair:
    """A byte-level tokenizer that gets a space before each text, and one that adds it."""

    def __init__(self, first: str, second: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; each thread would keep memory
        self.first = Tokenizer.from_file(first)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        self.second = SentencePieceProcessor(model_file=second)
        letters = pre_tokenizers.ByteLevel.alphabet()
        # The byte-level alphabet in order of bytes: printable ones stand for themselves, the rest follow from U+0100.
        own = [b for b in range(256) if chr(b) in letters]
        byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(own)))}
        names = self.first.get_vocab()
        tokens = [b""] * (max(names.values()) + 1)
        for name, number in names.items():
            tokens[number] = bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode()
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.bytes = [pa.array(tokens, pa.binary()), pa.array(
            [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], pa.binary())]
        self.cuts_at_spaces = not any(re.search("[^▁]▁", p) for p in pieces) and "ByteLevel" in str(self.first.pre_tokenizer)

    def encode(self, texts: list[str]) -> list[pa.Array]:
        """Token ids of ``texts``, one list each."""
        kind, first, second = pa.list_(pa.int32()), [], []
        for i in range(0, max(1, len(texts)), 10_000):  # an encoding takes far more room than its ids
            some = texts[i:i + 10_000]
            first.append(pa.array([e.ids for e in self.first.encode_batch([" " + t for t in some], add_special_tokens=False)], kind))
            second.append(pa.array(self.second.encode(some, num_threads=1), kind))
        return [pa.concat_arrays(first), pa.concat_arrays(second)]


@functools.lru_cache(maxsize=1)
def pair(first: str, second: str) -> Pair:
    """One pair of tokenizers per Python worker, kept between tasks."""
    return Pair(first, second)


def _ends(ids: pa.Array, vocabulary: pa.Array, name: str) -> pa.Table:
    """One row per token: its text's number, the byte after it, and its id."""
    flat, text = pc.list_flatten(ids), pc.list_parent_indices(ids)
    length = pc.cast(pc.binary_length(pc.take(vocabulary, flat)), pa.int64())
    total = pc.cumulative_sum(length)
    # The running sum starts anew in each text: take off what came before it.
    before = pc.subtract(total, length)
    starts = pc.take(ids.offsets, text)
    return pa.table({"text": text, "end": pc.subtract(total, pc.take(before, starts)), name: flat})


def align(ids: list[pa.Array], vocabularies: list[pa.Array]) -> pa.Table:
    """The links of texts given as two lists of token lists over the same bytes.

    Returns one row per linked pair of tokens, in order: ``text``, ``end`` (where the first
    of the two ends), ``a``, ``b`` and whether each of them ends there.
    """
    a, b = (_ends(i, v, n) for i, v, n in zip(ids, vocabularies, "ab"))
    joined = a.join(b, ["text", "end"], join_type="full outer", use_threads=False)
    joined = joined.sort_by([("text", "ascending"), ("end", "ascending")]).combine_chunks()
    # Between two neighbouring ends exactly one token of each kind lies: the next one to end.
    return pa.table({"text": joined["text"], "end": joined["end"], "a": pc.fill_null_backward(joined["a"]), "b": pc.fill_null_backward(joined["b"]),
                     "a_ends": pc.is_valid(joined["a"]), "b_ends": pc.is_valid(joined["b"])})


def _joined(values: pa.Array, sizes: np.ndarray, separator: str) -> pa.Array:
    """Runs of ``sizes`` strings, each joined to one."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), values), separator)


def _per(numbers: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(numbers, minlength=size)


def _group_texts(links: pa.Table, size: int) -> tuple[pa.Array, np.ndarray]:
    """Each text's groups as ``a1,a2|b1;a3|b2``, and their number."""
    text, sides = links["text"].to_numpy(), []
    closes = links["a_ends"].to_numpy() & links["b_ends"].to_numpy()
    group = np.cumsum(closes) - closes
    for name in "ab":
        ends = links[f"{name}_ends"]
        ids = pc.cast(links[name].filter(ends), pa.string()).combine_chunks()
        sides.append(_joined(ids, _per(group[ends.to_numpy()], int(closes.sum())), ","))
    groups = _per(text[closes], size)
    return _joined(pc.binary_join_element_wise(*sides, "|"), groups, ";"), groups


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of runs of ``sizes`` whole numbers."""
    total, ends = np.r_[0, np.cumsum(values)], np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


BLOCKS = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
          "groups_sha256 array<string>, pieces array<int>, sizes array<int>, link_pairs array<int>, link_sizes array<int>, "
          "a array<int>, b array<int>, n array<long>")


def _block(number: int, ids: pa.Array, column: pa.Array, tools: Pair) -> dict:
    texts = [t or "" for t in column.to_pylist()]
    cut = [t.split(" ") if tools.cuts_at_spaces and not JOINED_SPACE.search(t) else [t] for t in texts]
    sizes = np.fromiter(map(len, cut), np.int64, len(cut))
    pieces = pa.array([p for c in cut for p in c], pa.string()).dictionary_encode()
    which, known = pieces.indices.to_numpy(), pieces.dictionary
    tokens = tools.encode(known.to_pylist())
    whole = pc.binary_join_element_wise(pa.scalar(b"", pa.binary()), pc.cast(known, pa.binary()), pa.scalar(b" ", pa.binary()))
    same = np.ones(len(known), bool)
    for own, vocabulary in zip(tokens, tools.bytes):
        given = pa.ListArray.from_arrays(own.offsets, pc.take(vocabulary, pc.list_flatten(own)))
        same &= pc.equal(pc.binary_join(given, b""), whole).to_numpy(zero_copy_only=False)
    kept = (_sums(~same[which], sizes) == 0) & (np.fromiter(map(len, texts), np.int64, len(texts)) > 0)
    which, sizes = which[np.repeat(kept, sizes)], np.where(kept, sizes, 0)
    # Pieces of dropped texts only have no weight; those that differ can't be aligned.
    tokens = [pc.if_else(pa.array(same), own, pa.scalar([], own.type)) for own in tokens]
    links = align(tokens, tools.bytes)
    strings, groups = _group_texts(links, len(known))
    text = links["text"].to_numpy()
    per_piece = [_per(text[links["a_ends"].to_numpy()], len(known)), _per(text[links["b_ends"].to_numpy()], len(known)), groups, _per(text, len(known))]
    written = _joined(pc.take(strings, pa.array(which)), sizes, ";")
    weighted = links.select(["a", "b"]).append_column("n", pa.array(_per(which, len(known))[text]))
    pairs = weighted.group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")])
    numbered = weighted.select(["a", "b"]).append_column("at", pa.array(np.arange(len(text)))).join(
        pairs.select(["a", "b"]).append_column("pair", pa.array(np.arange(len(pairs)), pa.int32())), ["a", "b"], use_threads=False)
    link_pairs = np.empty(len(text), np.int32)
    link_pairs[numbered["at"].to_numpy()] = numbered["pair"].to_numpy()
    return {"block": number, "doc_id": ids, **dict(zip(("n_a", "n_b", "n_groups", "n_links"), (_sums(p[which], sizes) for p in per_piece))),
            "groups_sha256": [hashlib.sha256(w.as_buffer()).hexdigest() if k else "" for w, k in zip(written, kept)],
            "pieces": which, "sizes": sizes, "link_pairs": link_pairs, "link_sizes": per_piece[3],
            "a": pairs["a"].to_numpy(), "b": pairs["b"].to_numpy(), "n": pairs["n_sum"].to_numpy()}


def align_tokenizers(docs: DataFrame, first: str, second: str) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of all ``docs`` by two tokenizers.

    ``first`` is the path of a byte-level ``tokenizers`` file, ``second`` that of a
    ``sentencepiece`` model; every executor must be able to read both. Returns

    - the documents: ``doc_id``, numbers of tokens (``n_a``, ``n_b``), of groups and links,
      of links whose pair is the most frequent of its second id (``n_best``), the sum of
      the links' corpus-wide counts (``count_sum``) and the digest of the groups;
    - the pairs: ids ``a`` and ``b``, their ``links`` in all texts, and ``best``, whether no
      other pair of ``b`` has more.
    """
    fields = [f.split() for f in BLOCKS.split(", ")]
    types = {"long": pa.int64(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()), "array<string>": pa.list_(pa.string())}

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, number = pair(first, second), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                found = _block(number, part.column("doc_id").to_pylist(), part.column("text"), tools)
                yield pa.RecordBatch.from_arrays([pa.array([found[name]], types[kind]) for name, kind in fields], names=[n for n, _ in fields])
                number += 1
                del found
                pa.default_memory_pool().release_unused()

    spark = docs.sparkSession
    path = new_folder(spark, "aligned")
    # Writers and readers hold a whole row group, and a block is one long row: each gets a group of its own.
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, BLOCKS)
     .write.option("compression", "zstd").option("parquet.block.row.count.limit", 1).parquet(path))
    blocks = spark.read.parquet(path)
    counted = blocks.select("block", F.posexplode(F.arrays_zip("a", "b", "n"))).select("block", F.col("pos").alias("pair"), "col.*")
    totals = counted.groupBy("a", "b").agg(F.sum("n").alias("links")).where("links > 0")
    totals = cut_lineage(totals)
    highest = totals.groupBy("b").agg(F.max("links").alias("most"))  # at most one row per id of the vocabulary
    pairs = totals.join(F.broadcast(highest), "b").select("a", "b", "links", (F.col("links") == F.col("most")).alias("best"))
    own = (counted.select("block", "pair", "a", "b").join(pairs, ["a", "b"]).groupBy("block")
           .agg(F.collect_list(F.struct("pair", "links", "best")).alias("totals")))

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].values for name in batch.schema.names if name != "totals"}
                totals = batch.column("totals")[row]
                link_pairs, link_sizes, pieces, sizes = (block.pop(n).to_numpy().astype(np.int64) for n in ("link_pairs", "link_sizes", "pieces", "sizes"))
                value = np.zeros((2, link_pairs.max(initial=-1) + 1), np.int64)
                if totals.is_valid:
                    number, links, best = pa.array(totals.values).flatten()
                    value[:, number.to_numpy()] = best.to_numpy(zero_copy_only=False), links.to_numpy()
                n_best, count_sum = (_sums(_sums(v[link_pairs], link_sizes)[pieces], sizes) for v in value)
                yield pa.RecordBatch.from_arrays([*block.values(), pa.array(n_best), pa.array(count_sum)], names=[*block, "n_best", "count_sum"])

    listed = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    documents = (blocks.select("block", *listed, "link_pairs", "link_sizes", "pieces", "sizes").join(own, "block", "left").drop("block")
                 .mapInArrow(summed, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"))
    return documents, pairs
