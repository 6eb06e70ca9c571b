"""Exact top-k search by inner product, as tiled matrix products.

The searched rows are dealt into tiles and the queries into blocks, both of a fixed
size. Each tile meets each block once, in a task of its own that multiplies the two
matrices strip by strip and keeps the ``k`` best rows per query. The lists of a query
are then merged in a tree: groups of tiles first, then groups of groups, so that no
task holds more than a few lists of any query however many tiles there are.

Rows: vectors are arrays of whole numbers; null vectors and those with null components
take no part. A shorter vector counts as filled up with zeros. An id names one vector:
of rows that repeat it, one counts. Scores are exact; where they could pass the range
of BIGINT they are computed in double precision and end at that range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE_ROWS, BLOCK_ROWS, STRIP_ROWS = 8192, 4096, 256
#: Lists of a query that are merged at once.
FAN_IN = 64


def scaled(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null if one is null, NaN or infinite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids in order, and their vectors filled up to ``width``."""
    ids, first = np.unique(table.column("id").to_numpy(), return_index=True)
    lists = table.column("vector").combine_chunks()
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lengths), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = values
    return ids, rows[first]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two BIGINT matrices."""
    most = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * a.shape[1]
    if most < 2 ** 53:  # exact in double precision, which matrix libraries are fast at
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    if most < 2 ** 63:
        return a @ b.T
    score = a.astype(float) @ b.astype(float).T
    top = np.iinfo(np.int64)
    return np.where(score >= 2.0 ** 63, top.max, np.clip(score, -2.0 ** 63, 2.0 ** 63 - 1025).astype(np.int64))


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and score of the ``k`` highest allowed ones per row; ties to the left."""
    k, n = min(k, scores.shape[1]), scores.shape[1]
    ranked = np.where(allowed, scores, np.iinfo(np.int64).min)
    least = np.partition(ranked, n - k, axis=1)[:, n - k]
    row, column = np.nonzero((ranked >= least[:, None]) & allowed)
    order = np.lexsort((column, ~scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    row, column = row[place < k], column[place < k]
    return row, column, scores[row, column]


def top_k(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, its own id excepted.

    Both inputs have ``id`` (BIGINT) and ``vector`` (ARRAY<BIGINT>). Returns
    ``query_id``, ``rank`` (from 1), ``id`` and ``score``; ties go to the smaller id.
    """
    whole = "id is not null and vector is not null and not exists(vector, x -> x is null)"
    queries, rows = (df.select("id", "vector").where(whole) for df in (queries, rows))
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    tiles = max(1, -(-rows.count() // TILE_ROWS))

    def dealt(df: DataFrame, own: str, parts: int, other: str, times: int) -> DataFrame:
        return df.select("id", "vector", F.lit(own == "block").alias("wanted"),
                         F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias(other))

    def search(key: tuple, table: pa.Table) -> pa.Table:
        width = pc.max(pc.list_value_length(table.column("vector"))).as_py()
        wanted = table.column("wanted")
        (query_ids, queries), (ids, held) = _matrix(table.filter(wanted), width), _matrix(table.filter(pc.invert(wanted)), width)
        found = [np.empty((0, 4), np.int64)]
        for i in range(0, len(query_ids) if len(ids) else 0, STRIP_ROWS):
            own = query_ids[i:i + STRIP_ROWS]
            row, column, scores = best(products(queries[i:i + STRIP_ROWS], held), own[:, None] != ids, k)
            found.append(np.column_stack([own[row], np.full(len(row), key[0].as_py()), ids[column], scores]))
        return pa.table(dict(zip(("query_id", "tile", "id", "score"), np.concatenate(found).T)))

    both = dealt(queries, "block", blocks, "tile", tiles).unionByName(dealt(rows, "tile", tiles, "block", blocks))
    lists = both.groupBy("tile", "block").applyInArrow(search, "query_id long, tile long, id long, score long")
    while True:
        tiles = -(-tiles // FAN_IN)
        lists = lists.withColumn("tile", F.floor(F.col("tile") / FAN_IN))
        order = Window.partitionBy("query_id", "tile").orderBy(F.desc("score"), "id")
        lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if tiles == 1:
            return lists.select("query_id", "rank", "id", "score")
