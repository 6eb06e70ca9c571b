"""Repeated strings, aligned tokens and whitened vectors against plain versions, on made-up rows."""

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from roadspeed.llm import alignment, queries, substring_dedup, suffix_array, whitening


def test_suffix_arrays_and_common_prefixes():
    random = np.random.default_rng(0)
    for turn in range(150):
        text = random.integers(1, random.integers(2, 7), random.integers(0, 1500 if turn % 5 == 0 else 200))
        if turn % 3 == 0:
            text = np.tile(text[:len(text) // 7 + 1], 7)  # repeats need several levels
        text = text * (300 if turn % 4 == 0 else 1)
        assert suffix_array.suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        data = np.append(text % 251, 255).astype(np.uint8)
        data[random.integers(0, len(data), 3)] = 255
        before, common = suffix_array.common_prefixes(data, suffix_array.suffix_array(data.astype(int) + 1), 255)
        for i in np.flatnonzero(before >= 0):
            a, b = data[i:].tobytes().split(b"\xff")[0], data[before[i]:].tobytes().split(b"\xff")[0]
            assert common[i] == len(os.path.commonprefix([a, b]))


def without_repeats(rows, length):
    """Each text's size, removed runs and kept bytes, from all its strings."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    for i, text in texts:
        covered = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - length + 1):
            if seen[text[k:k + length]] > 1:
                covered[k:k + length] = True
        edges = np.flatnonzero(np.diff(covered.astype(int), prepend=0))
        yield i, len(text), [tuple(e) for e in edges.reshape(-1, 2).tolist()], np.frombuffer(text, np.uint8)[~covered[:-1]].tobytes()


def texts_with_repeats():
    random = np.random.default_rng(1)

    def prose(n):
        return " ".join(f"w{i}é" for i in random.integers(0, 300, n))

    base = prose(200)
    rows = [(0, None), (1, ""), (2, "short"), (3, base), (3, base), (4, base[:300] + "X" + base[301:]), (5, "ab" * 300),
            (6, "a" * 500), (7, prose(50) + base[100:200] + prose(50)), (8, prose(2000))]
    rows += [(10 + i, prose(20) + base[200:200 + int(random.integers(10, 90))] + prose(20)) for i in range(100)]
    return rows + [(200 + i, prose(5) + "common phrase here" + prose(5)) for i in range(100)]


@pytest.mark.parametrize("length,group", [(40, 2000), (40, 10), (7, 50)])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, length, group):
    monkeypatch.setattr(substring_dedup, "GROUP_ROWS", group)  # deals frequent grams into several shards
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 20_000)
    docs = spark.createDataFrame(texts_with_repeats(), "doc_id long, text string").withColumn("kept", F.lit("x"))
    found = substring_dedup.without_repeated_strings(docs, length).collect()
    assert (sorted((r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in found)
            == sorted(without_repeats(texts_with_repeats(), length)))
    assert substring_dedup.without_repeated_strings(docs.limit(0), length).count() == 0


def test_stretches_cover_every_string_across_parts(monkeypatch):
    monkeypatch.setattr(substring_dedup, "PART_STARTS", 100)
    monkeypatch.setattr(substring_dedup, "STRETCH_STARTS", 7)
    data, ends = np.frombuffer(b"ab" * 400 + b"the end of it", np.uint8), np.array([0, 300, 310, 813])
    covered = [s for a, b, *_ in substring_dedup.stretches(data, ends, 40) for s in range(a, b + 1)]
    assert covered == [*range(261), *range(310, 774)]


FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def aligned_plainly(rows, files):
    """Token counts, groups and links of each text by comparing all byte ranges."""
    tools = alignment.pair(*files)
    names = [v.to_pylist() for v in tools.bytes]
    texts, seen = [], Counter()
    for i, text in rows:
        ids = [] if not text else [tools.first.encode(" " + text, add_special_tokens=False).ids, tools.second.encode(text)]
        if any(b"".join(n[t] for t in own) != (" " + text).encode() for own, n in zip(ids, names)) or not ids:
            texts.append((i, None))
            continue
        ends = [np.cumsum([len(n[t]) for t in own]).tolist() for own, n in zip(ids, names)]
        links = [(a, b) for a, e, s in zip(ids[0], ends[0], [0, *ends[0]]) for b, f, r in zip(ids[1], ends[1], [0, *ends[1]]) if s < f and r < e]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = ["|".join(",".join(str(t) for t, e in zip(own, end) if low < e <= high) for own, end in zip(ids, ends))
                  for low, high in zip([0, *cuts], cuts)]
        seen.update(links)
        texts.append((i, (len(ids[0]), len(ids[1]), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest())))
    most = {}
    for (_, b), n in seen.items():
        most[b] = max(n, most.get(b, 0))
    return seen, [(i, 0, 0, 0, 0, "", 0, 0) if t is None else
                  (i, *t[:3], len(t[3]), t[4], sum(seen[k] == most[k[1]] for k in t[3]), sum(seen[k] for k in t[3])) for i, t in texts]


def test_aligned_tokens_equal_plain_comparison(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]
    rows = [(0, None), (1, ""), (2, " "), (3, "a b"), (3, "a b"), (4, "Ünïcode ß 日本語 é 🙂 x"), (5, "two  spaces\n\nlines \n x"),
            (6, "<|endoftext|> <s> it's 12,5 %"), (7, "▁x y"), (8, " lead"), (9, "trail "), (10, "tab\tx y z  q"), (11, "é ̈x ﬁ"),
            (12, "unbelievable internationalisation 1234567 !!!??? " * 20 + "end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit(1)).repartition(3)
    found, pairs = alignment.align_tokenizers(docs, *files)
    seen, expected = aligned_plainly(rows, files)
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")
    assert sorted(tuple(r[c] for c in columns) for r in found.collect()) == sorted(expected)
    assert {(r.a, r.b): r.links for r in pairs.collect()} == seen
    assert alignment.align_tokenizers(docs.limit(0), *files)[0].count() == 0


def test_blocks_are_read_one_at_a_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 20)
    monkeypatch.setattr(alignment, "new_folder", lambda *_: str(tmp_path / "aligned"))
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(12)], "doc_id long, text string").coalesce(1)
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]
    assert alignment.align_tokenizers(docs, *files)[0].count() == 12
    written = [pq.ParquetFile(f).metadata for f in (tmp_path / "aligned").glob("*.parquet")]
    assert sum(m.num_rows for m in written) == sum(m.num_row_groups for m in written) == 12


def test_principal_components():
    random = np.random.default_rng(0)
    for turn in range(30):
        size = int(random.integers(1, 50))
        rows = random.standard_normal((int(random.integers(2, 100)), size)) * np.exp(random.standard_normal(size) * turn / 10)
        matrix = np.cov(rows.T, bias=True).reshape(size, size) if turn % 5 else np.diag(random.integers(0, 3, size)).astype(float)
        values, vectors = whitening.principal_components(matrix)
        scale = max(np.abs(matrix).max(), 1e-300) * size
        assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1]).max() < 1e-13 * scale
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * scale
        assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-12


def test_whitened_vectors(spark):
    random = np.random.default_rng(2)
    rows = (10 ** 6 + 50 * random.standard_normal((300, 20)) @ random.standard_normal((20, 20))).astype(int).tolist()
    rows += [rows[0], None, [None] * 20, rows[1][:12]]
    df = spark.createDataFrame(list(enumerate(rows)), "id long, vector array<long>").withColumn("n", F.lit("x"))
    whole = {i: [*r, *[0] * (20 - len(r))] for i, r in enumerate(rows) if r and None not in r}
    fit = np.array(sorted(set(map(tuple, whole.values()))), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = ((n * fit - sums) / n).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    found = {}
    for r in whitening.whiten(df, 3).collect():
        exact = sum((n * x - s) ** 2 for x, s in zip(whole[r.id], sums))
        assert r.n == n and r.deviation == exact and r.identity_error < 1e-4
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-6)
        own = ((n * np.array(whole[r.id], object) - sums) / n).astype(float) @ vectors[:, -r.component] / values[-r.component] ** 0.5
        assert abs(r.whitened) == pytest.approx(abs(own), rel=1e-6, abs=1e-6)
        found[r.id, r.component] = r.whitened
    assert set(found) == {(i, c) for i in whole for c in (1, 2, 3)}
    far = spark.createDataFrame([(1, [10 ** 12] * 2), (2, [0, 1]), (3, [1, 0])], "id long, vector array<long>")
    assert {r.id: r.deviation for r in whitening.whiten(far, 1).collect()} == {1: None, 2: None, 3: None}
    assert whitening.whiten(df.limit(0)).count() == whitening.whiten(df.where("id in (0, 300)")).count() == 0


def test_queries_on_odd_tables(spark):
    folder = data_dir("odd")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    found = [tuple(r) for r in queries.unrepeated_documents(spark, folder).collect()]
    assert sorted(found) == sorted((i, n, sum(b - a for a, b in runs), len(runs), hashlib.sha256(kept).hexdigest())
                                   for i, n, runs, kept in without_repeats(docs, 400))
    assert queries.aligned_tokens(spark, folder).count() == len(docs)
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where("forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))")
    assert queries.whitened_vectors(spark, folder).count() == 16 * vectors.count()
