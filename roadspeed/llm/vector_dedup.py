"""Near-duplicate vectors by cosine, found with a forest of random-projection trees.

A tree splits vectors again and again by their projection on a random direction, at the
median. Vectors close to a split go to both sides, so that near ones seldom part, and
several trees with other directions catch those that do. Only vectors that share a leaf
are compared, in double precision, so no link below the threshold is ever reported.

Splits are fitted on a bounded sample; every vector is then routed through all trees.
Equal vectors are merged beforehand. A leaf too large for one task, such as a big group
of near copies, is dealt into chunks whose pairs are compared in tasks of their own.
A task returns link counts and one representative per connected group, not pairs; a
pair that meets in several leaves is counted in the first of them only.

Rows: null, empty and zero vectors and those with null, NaN or infinite components link
with nothing. A shorter vector counts as filled up with zeros. Rows that
repeat an id are reported each, alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.llm.common import components, cut_lineage

TREES = 8
#: Most vectors that splits are fitted on; a leaf holds at least ``LEAF_SAMPLE`` of them.
SAMPLE_ROWS, LEAF_SAMPLE = 20_000, 16
#: Vectors per leaf that splitting aims at, and vectors per chunk of a larger leaf.
LEAF_ROWS, CHUNK_ROWS = 1_000, 2_000


def unit_rows(lists: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of length 1, cut or filled up to ``width`` (default: the longest)."""
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(int)
    rows = np.zeros((len(lengths), lengths.max(initial=0)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=0)  # keeps squares in range
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    if width is None:
        return rows
    return np.pad(rows[:, :width], ((0, 0), (0, max(0, width - rows.shape[1]))))


@dataclass
class Forest:
    """Split nodes of all trees; a child is a node's number or, negative, ~leaf."""

    margin: float
    directions: list[np.ndarray] = field(default_factory=list)
    splits: list[tuple[float, int, int]] = field(default_factory=list)
    roots: list[int] = field(default_factory=list)
    leaves: int = 0

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_sample: int, threshold: float, trees: int, seed: int = 5) -> Forest:
        """``sample`` holds unit vectors; a leaf keeps at most ``leaf_sample`` if it can."""
        # Projections of two vectors at the threshold differ by this much on average.
        forest = cls(0.5 * np.sqrt(2 * (1 - threshold) / max(1, sample.shape[1])))
        random = np.random.default_rng(seed)
        forest.roots = [forest._grow(sample, leaf_sample, random) for _ in range(trees)]
        return forest

    def _grow(self, rows: np.ndarray, leaf_sample: int, random: np.random.Generator) -> int:
        for _ in range(3 if len(rows) > leaf_sample else 0):
            direction = random.standard_normal(rows.shape[1])
            direction /= np.linalg.norm(direction)
            at = rows @ direction
            middle = float(np.median(at))
            left, right = at <= middle + self.margin, at >= middle - self.margin
            if max(left.sum(), right.sum()) < 0.85 * len(rows):
                node = len(self.splits)
                self.directions.append(direction)
                self.splits.append((middle, 0, 0))
                self.splits[node] = (middle, self._grow(rows[left], leaf_sample, random),
                                     self._grow(rows[right], leaf_sample, random))
                return node
        self.leaves += 1
        return -self.leaves

    def route(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (row, leaf) pairs, by row and leaf."""
        found, todo = [], [(root, np.arange(len(rows))) for root in self.roots]
        while todo:
            node, own = todo.pop()
            if node < 0:
                found.append(np.column_stack([own, np.full(len(own), ~node)]))
            elif len(own):
                middle, left, right = self.splits[node]
                at = rows[own] @ self.directions[node]
                todo += [(left, own[at <= middle + self.margin]), (right, own[at >= middle - self.margin])]
        pairs = np.concatenate([*found, np.empty((0, 2), int)])
        pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
        return pairs[:, 0], pairs[:, 1]


def _met_before(a: np.ndarray, b: np.ndarray, leaf: int) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (leaf numbers, -1 for none) share an earlier leaf."""
    earlier = np.unique(np.concatenate([a[(a >= 0) & (a < leaf)], b[(b >= 0) & (b < leaf)]]))
    if not len(earlier):
        return np.zeros((len(a), len(b)), bool)

    def marks(leaves: np.ndarray) -> np.ndarray:
        out = np.zeros((len(leaves), len(earlier)), np.float32)
        row, column = np.nonzero((leaves >= 0) & (leaves < leaf))
        out[row, np.searchsorted(earlier, leaves[row, column])] = 1
        return out

    return marks(a) @ marks(b).T > 0


def _padded(lists: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(int)
    out = np.full((len(lengths), lengths.max(initial=0)), -1)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def groups(near: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Connected groups of a link matrix, as the rows and columns of each."""
    rows, columns = near.any(axis=1), near.any(axis=0)  # those not reached yet
    for start in np.flatnonzero(rows):
        if not rows[start]:
            continue
        rows[start] = False
        new, own, others = np.array([start]), [], []
        while len(new):
            own.append(new)
            reached = np.flatnonzero(near[new].any(axis=0) & columns)
            columns[reached] = False
            others.append(reached)
            new = np.flatnonzero(near[:, reached].any(axis=1) & rows)
            rows[new] = False
        yield np.concatenate(own), np.concatenate(others)


def compare(rows: pa.Table, leaf: int, apart: bool, threshold: float) -> pa.Table:
    """Links within a leaf's chunk, or between its two chunks if ``apart``.

    Returns per linked vector the copies newly linked to it, and the smallest id of its
    connected group.
    """
    chunk = rows.column("chunk").to_numpy()
    first = np.flatnonzero(chunk == chunk.min())
    second = np.flatnonzero(chunk != chunk.min()) if apart else first
    ids, copies = rows.column("id").to_numpy(), rows.column("copies").to_numpy()
    units, leaves = unit_rows(rows.column("vector").combine_chunks()), _padded(rows.column("leaves").combine_chunks())
    count, lowest = np.zeros(len(ids), np.int64), ids.copy()
    links = np.zeros((len(first), len(second)), bool)
    for i in range(0, len(first), 512):
        own = first[i:i + 512]
        near = units[own] @ units[second].T >= threshold
        if not apart:
            near[np.arange(len(own)), np.arange(i, i + len(own))] = False
        links[i:i + 512] = near
        r, c = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if not len(r):
            continue
        own, other, near = own[r], second[c], near[np.ix_(r, c)]
        new = near & ~_met_before(leaves[own], leaves[other], leaf)
        count[own] += new @ copies[other]
        if apart:
            count[other] += copies[own] @ new
    if not apart:
        np.fill_diagonal(links, links.any(axis=1))  # a vector's row and column belong together
    for r, c in groups(links):
        members = np.concatenate([first[r], second[c]])
        lowest[members] = ids[members].min()
    linked = (count > 0) | (lowest < ids)
    return pa.table({"id": ids[linked], "links": count[linked], "lowest": lowest[linked]})


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, trees: int = TREES) -> DataFrame:
    """Link all vectors with a cosine of at least ``threshold``.

    ``vectors`` has ``id`` (BIGINT) and ``vector`` (an array of numbers). Returns for
    every row ``id``, ``n_links`` and ``component_id``, the smallest id reachable.
    """
    valid = vectors.select("id", F.col("vector").cast("array<double>").alias("vector")).where(
        "forall(vector, x -> coalesce(abs(x) < double('Infinity'), false)) and exists(vector, x -> x != 0)")
    merged = cut_lineage(valid.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    total = merged.count()
    part = min(1.0, 1.2 * SAMPLE_ROWS / max(1, total))
    sample = merged.where((F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(part * (1 << 20)))).select("vector").limit(SAMPLE_ROWS)
    sample = unit_rows(sample.toArrow().column("vector").combine_chunks())
    forest = Forest.fit(sample, max(LEAF_SAMPLE, LEAF_ROWS * len(sample) // max(1, total)), threshold, trees)
    width = sample.shape[1]

    def routed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, leaf = forest.route(unit_rows(batch.column("vector"), width))
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leaf, pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "leaves"])

    rows = cut_lineage(merged.mapInArrow(routed, "vector array<double>, id long, copies long, leaves array<int>"))
    exploded = rows.withColumn("leaf", F.explode("leaves"))
    # One row per leaf, and there are fewer leaves than sample rows times trees.
    chunks = exploded.groupBy("leaf").agg(F.ceil(F.count("*") / CHUNK_ROWS).cast("int").alias("chunks"))
    pairs = (exploded.join(F.broadcast(cut_lineage(chunks)), "leaf")
             .withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("id", "copies", "vector", "leaves", "leaf", "chunk",
                     F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high")))

    def linked(key: tuple, table: pa.Table) -> pa.Table:
        leaf, low, high = (k.as_py() for k in key)
        return compare(table, leaf, low != high, threshold)

    found = cut_lineage(pairs.groupBy("leaf", "low", "high").applyInArrow(linked, "id long, links long, lowest long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "first_id")
    roots = components(found.select("id", "lowest")).withColumnRenamed("node", "first_id")
    members = (valid.join(merged.withColumnRenamed("id", "first_id"), "vector")
               .select("id", "first_id", "copies").distinct())
    result = (members.join(links, "first_id", "left").join(roots, "first_id", "left")
              .select(F.col("id").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("root", "first_id").alias("component_id"))
              .groupBy("of").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")))
    return (vectors.select("id").join(result, F.col("id") == F.col("of"), "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))
