"""Pack tokenized documents into fixed-length training sequences, best fit decreasing.

A document becomes the token ids of its whole text plus an end id. Documents longer
than a sequence are cut into full pieces and a rest. The pieces are dealt evenly to
packers, each of which reads its share from longest to shortest and puts every piece
into the open sequence with the least room that still takes it. A segment tree over
remaining capacities finds that sequence in logarithmic time, and pieces pass through
in a stream, so a packer holds counters only, whatever the documents weigh.

Rows: a null text is an empty one and yields just the end id. Repeated rows are packed
each. Columns other than ``doc_id`` and ``text`` play no part.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.llm.common import slices

#: Pieces of one packer: enough for sequences to fill up, few enough for one task.
PIECES_PER_PACKER = 25_000
#: Words whose ids a worker remembers; it starts anew beyond that.
KNOWN_WORDS = 300_000


class BestFit:
    """Open bins of equal ``capacity``, found by least sufficient room."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.bins = 0
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        # counts[leaves + room] is the number of open bins with that room; parents add up.
        self.counts = [0] * (2 * self.leaves)

    def _add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += change
            node >>= 1

    def _tightest(self, size: int) -> int | None:
        """The least room of at least ``size`` among open bins."""
        counts, node = self.counts, self.leaves + size
        if counts[node]:
            return size
        while node > 1:  # climb until a right sibling holds bins, then go down on the left
            if not node & 1 and counts[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if counts[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None

    def place(self, size: int) -> tuple[int, int]:
        """Put a piece into the tightest open bin, or a new one; returns bin and offset."""
        if size > self.capacity:
            raise ValueError(f"a piece of {size} doesn't fit into {self.capacity}")
        room = self._tightest(size)
        if room is None:
            room, own = self.capacity, self.bins
            self.bins += 1
        else:
            own = self.open[room].pop()
            self._add(room, -1)
        if room > size:
            self.open[room - size].append(own)
            self._add(room - size, 1)
        return own, self.capacity - room


def pack(pieces: DataFrame, capacity: int, packers: int, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Give every row with an INT or BIGINT ``length`` its place in a sequence.

    Returns the rows with ``sequence_id`` and ``offset`` (BIGINT; columns of that name
    are replaced). ``packers`` is the number of shares packed apart, each leaving a few
    sequences unfilled; ``order`` names the columns that tell rows apart, so that a
    rerun task places them alike.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = BestFit(capacity), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = np.array([bins.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(placed[:, 0] + first), pa.array(placed[:, 1])],
                                             names=[*batch.schema.names, "sequence_id", "offset"])

    dealt = pieces.repartition(packers, *order).sortWithinPartitions(F.desc("length"), *order)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return dealt.mapInArrow(each, f"{schema}, sequence_id long, offset long")


class WordEncoder:
    """Token ids of texts by a ``tokenizers`` file, remembering the ids of seen words.

    Where the file drops white space and never joins what stands on either side of it,
    a text's ids are those of its words in a row. Where it also lower-cases, and parts
    letters from punctuation, a word's letters go straight to its merge table. Other
    files get whole texts.
    """

    LETTERS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        file = json.loads(self.tokenizer.to_str())
        steps = [s["type"] for s in (file["normalizer"] or {}).get("normalizers", [])]
        split = ((file["pre_tokenizer"] or {}).get("pretokenizers") or [{}])[0]
        self.by_word = (steps == ["NFC", "Replace", "Lowercase"] and split.get("behavior") == "Removed"
                        and split["pattern"].get("Regex", "").endswith(r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"))
        self.known: dict[str, bytes] = {}

    def _piece(self, piece: str) -> list[int]:
        if not piece:
            return []
        if not piece.isascii():
            piece = self.to_bytes.pre_tokenize_str(piece)[0][0]
        return [t.id for t in self.tokenizer.model.tokenize(piece)]

    def word(self, word: str) -> bytes:
        """A word's ids as 32-bit numbers."""
        ids = self.known.get(word)
        if ids is None:
            plain = self.LETTERS.fullmatch(word)
            found = (self._piece(plain[1].lower()) + self._piece(plain[2]) if plain
                     else self.tokenizer.encode(word, add_special_tokens=False).ids)
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            ids = self.known[word] = array("I", found).tobytes()
        return ids

    def texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        if not self.by_word:
            for text in column:
                yield np.array(self.tokenizer.encode(text.as_py() or "", add_special_tokens=False).ids, np.uint32)
            return
        lists = pc.split_pattern(pc.replace_substring(pc.fill_null(column, ""), "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        known, word = self.known.get, self.word
        ids = [known(w) or word(w) for w in words.dictionary.to_pylist()]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, flat = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(ids), np.uint32)
        which = words.indices.to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        for i, end in zip(np.r_[0, ends[:-1]], ends):
            own = which[i:end]
            take = lengths[own]
            shift = np.repeat(starts[own] - (np.cumsum(take) - take), take)
            yield flat[shift + np.arange(len(shift))]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per file and Python worker, kept between tasks."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize whole texts and cut those over ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (INT from 0), ``start`` (the document's ids before it),
    ``length`` and ``ids`` (BINARY, little-endian unsigned 32-bit). ``tokenizer`` is the
    path of a ``tokenizers`` file that every executor can read.
    """
    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                rows = []
                for doc, ids in zip(part.column("doc_id").to_pylist(), texts.texts(part.column("text"))):
                    data, n = np.append(ids, np.uint32(end_id)).astype("<u4").tobytes(), len(ids) + 1
                    rows += [(doc, i // capacity, i, min(capacity, n - i), data[4 * i:4 * (i + capacity)])
                             for i in range(0, n, capacity)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(each, "doc_id long, piece int, start long, length long, ids binary")


def packers_for(docs: DataFrame) -> int:
    """The number of packers for a table of documents."""
    return max(1, round(docs.count() / PIECES_PER_PACKER))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all ``docs``: the rows of ``token_pieces`` with ``sequence_id`` and ``offset``.

    A sequence is the ``ids`` of its pieces in order of ``offset``, without gaps.
    """
    return pack(token_pieces(docs, tokenizer, capacity, end_id), capacity, packers_for(docs))
