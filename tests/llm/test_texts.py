"""Packing, SimHash groups, repeated lines, mixing and languages on small made-up rows."""

import os
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from roadspeed.llm import language, line_dedup, mixing, packing, simhash
from roadspeed.llm.common import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the road runs along a river and then over the hill towards town where it meets another one".split()


def prose(seed, n):
    random = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{random.integers(50)}" for i in random.integers(len(WORDS), size=n))


def table(spark, texts, extra=""):
    rows = [(i, t, "en", f"src{i % 3}", len(t or "")) for i, t in texts]
    df = spark.createDataFrame(rows, DOCS)
    return df.withColumn(extra, F.lit("x")) if extra else df


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "a"), (5, "a b"), (6, "Ünïcode ß 日本語 é"), (6, "Ünïcode ß 日本語 é"),
       (7, prose(7, 30_000)), (8, "it's 12,5 % - OK? <|endoftext|> ퟿"), (9, "word " * 3000)]


def test_components(spark):
    links = [(5, 4), (4, 3), (3, 2), (2, 1), (9, 8), (7, 7), (8, 12), (-3, 12)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 8: -3, 9: -3, 12: -3, -3: -3}
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_ids_equal_those_of_whole_texts(name):
    import pyarrow as pa
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = [t for _, t in ODD] + ["Don't,stop!!", "x's-y ΣΑΣ İ ÀÉ*** ÿ_", "  two\n\nlines\r\n", "Ño a b"]
    for text, ids in zip(texts, encoder.texts(pa.array(texts))):
        assert ids.tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packing(spark, tokenizer):
    docs = table(spark, ODD + [(i, prose(i, i)) for i in range(10, 200)], "offset")
    rows = packing.pack_documents(docs, tokenizer, 256).collect()
    texts = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.length == len(r.ids) // 4 <= 256 and r.start == 256 * r.piece
        texts.setdefault(r.doc_id, []).append(r.ids)
    encode = packing.WordEncoder(tokenizer).tokenizer.encode
    for i, text in dict(ODD).items():
        want = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(texts[i]) == (want if i != 6 else want * 2)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and len(ends) <= 1.02 * sum(ends.values()) / 256 + 1
    assert packing.pack_documents(docs.limit(0), tokenizer).count() == 0


def test_best_fit_takes_the_tightest_bin():
    random, bins, room = np.random.default_rng(1), packing.BestFit(100), {}
    for size in random.integers(1, 101, 500).tolist():
        fits = [r for r in room.values() if r >= size]
        own, offset = bins.place(size)
        assert room.get(own, 100) == (min(fits) if fits else 100) == 100 - offset
        room[own] = 100 - offset - size


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(1, len(words))))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_covering_masks_never_miss():
    random = np.random.default_rng(2)
    for free, fixed in ((range(64), 0), (range(20, 50), (1 << 20) - 1)):
        masks = simhash.covering_masks(list(free), 3, fixed)
        for _ in range(3000):
            differ = sum(1 << int(b) for b in random.choice(list(free), 3, replace=False))
            assert any(m & differ == 0 for m in masks)
        assert all(m & fixed == fixed and m.bit_count() > fixed.bit_count() for m in masks)


def test_top_bit_counts():
    values = np.array([1, 1 - 2 ** 63, -1, -8])
    assert simhash.bucket_links(values, 3) == [(1 - 2 ** 63, 1), (-8, -1)]


def test_near_copies(spark):
    base = prose(3, 400).split()
    texts = ODD + [(i, " ".join(base[:i] + ["changed"] + base[i:])) for i in range(20, 60)] + [(i, prose(i, 60)) for i in range(200, 260)]
    want = {i: plain_fingerprint(t) for i, t in texts}
    group = {i: i for i in want}
    for _ in want:
        group = {i: min(group[j] for j in want if (want[i] ^ want[j]).bit_count() <= 3) for i in want}
    docs = table(spark, texts, "fingerprint")
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in found} == {i: (want[i], group[i]) for i in want}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    values = spark.createDataFrame([(r.fingerprint,) for r in found], "value long").distinct()
    split = {r.node: r.root for r in components(simhash.near_fingerprints(values, 3, bucket_rows=38)).collect()}
    whole = {r.node: r.root for r in components(simhash.near_fingerprints(values, 3)).collect()}
    assert split == whole and len(whole) > 4  # large buckets are covered again without loss


def test_repeated_lines(spark):
    a, b, c, d = (prose(i, 12) for i in range(40, 44))
    texts = [(1, f"{a}\n{b}\nshort"), (2, f"new\n{a}\n\n{b}\nend"), (3, f"{b}\nshort\n{c}"), (4, f"{a}\n{b}\nshort"),
             (5, f"{d}\n{c}\nshort\n{d}"), (6, None), (7, ""), (8, "short"), (9, f"x {a}")]
    docs = table(spark, texts, "repeats")
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_blocks(docs).collect()}
    assert found == {1: f"{a}\n{b}\nshort", 2: "new\nend", 3: c, 4: "", 5: f"{d}\n{d}",
                     6: None, 7: "", 8: "short", 9: f"x {a}"}
    assert line_dedup.without_repeated_blocks(docs.limit(0)).count() == 0


@pytest.mark.parametrize("common", [0, 10_000])
def test_repeated_parts_of_lines(spark, monkeypatch, common):
    monkeypatch.setattr(line_dedup, "COMMON", common)
    a, b, c, d, e = (f"{prose(i, 12)}." for i in range(50, 55))
    texts = [(1, f"{a} {b} {c}\n{d}"), (2, f"{e} {a} {b} changed {c}"), (3, f"{e}x {c} more"), (4, f"{e}y\n{d} {e}z"),
             (5, f"{d}\r\nnew {a}")]
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_blocks(table(spark, texts)).collect()}
    assert found == dict(texts) | {2: f"{e} changed {c}", 5: f"new {a}"}


def test_short_sentences_match_whatever_stands_before_them(spark):
    passage = " ".join(f"{prose(i, 5)}." for i in range(60, 74))
    texts = [(1, passage), (2, f"{prose(80, 5)}. {passage}"), (3, f"{prose(81, 3)}. {passage} {prose(82, 3)}.")]
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_blocks(table(spark, texts)).collect()}
    assert found == {1: passage, 2: f"{prose(80, 5)}. ", 3: f"{prose(81, 3)}. {prose(82, 3)}."}


def test_copies_are_found_though_an_earlier_document_has_other_order(spark):
    lines = [prose(i, 6) for i in range(100, 120)]
    texts = [(1, "\n".join(lines[::-1])), (2, "\n".join(lines)), (3, "\n".join(lines)), (4, "\n".join(["new", *lines[5:]]))]
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_blocks(table(spark, texts)).collect()}
    assert (found[1], found[3], found[4]) == (texts[0][1], "", "new")


def test_repeated_passages_without_spaces(spark):
    chinese = "这条路沿着河流延伸然后翻过山丘通向城镇。它在那里与另一条路相遇并继续向北延伸到海边的港口。"
    thai = "ถนนสายนี้ทอดยาวไปตามแม่น้ำแล้วข้ามเนินเขาไปยังเมือง"
    texts = [(1, f"{chinese}\n{thai}"), (2, f"新的开头。{chinese}新的结尾"), (3, f"new\n{thai}\nend"), (4, f"{chinese}\nlast")]
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_blocks(table(spark, texts)).collect()}
    assert found == {1: texts[0][1], 2: "新的开头。新的结尾", 3: "new\nend", 4: "last"}


def test_patience_keeps_order():
    assert line_dedup.in_order(np.array([5, 1, 2, 9, 3, 4])).tolist() == [1, 2, 4, 5]
    own, other = np.arange(5), np.array([10, 11, 3, 12, 13])
    assert line_dedup.aligned(own, other).tolist() == [True, True, False, True, True]


def test_mixing(spark):
    rows = [(i, "x" * 10, "en", "big" if i % 10 else None, 10) for i in range(4000)] + [(9999, None, None, "empty", 0)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("copy", F.lit("x"))
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0), ("absent", 1.0)], "source string, weight double")
    found = mixing.mix_sources(docs, weights).toPandas()
    share = found.source.isna().mean()
    assert abs(share - 0.75) < 0.03 and abs(len(found) / 4000 - 1) < 0.08
    counts = found[found.source.isna()].groupby("doc_id").size().reindex(range(0, 4000, 10), fill_value=0)
    assert abs(counts.mean() - 7.5) < 0.5 and abs(counts.var() / 7.5 - 1) < 0.3  # as Poisson has it
    assert (found.groupby("doc_id").copy.max() + 1 == found.groupby("doc_id").size()).all()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_poisson_steps(spark):
    from math import exp, factorial
    steps = spark.range(1).select(mixing.poisson_steps(F.lit(2.5)).alias("s")).first().s
    want = np.cumsum([exp(-2.5) * 2.5 ** k / factorial(k) for k in range(len(steps))])
    assert np.allclose(steps, want) and steps[-1] > 1 - 1e-12


def test_languages(spark):
    """Held-out accuracy on two made-up languages, and evidence beside the text."""
    def sentence(seed, letters):
        random = np.random.default_rng(seed)
        return " ".join("".join(random.choice(list(letters), 5)) for _ in range(20))

    rows = [(i, sentence(i, "aeioulmn" if i % 2 else "krtzguwö"), ("Aa" if i % 2 else "kk") if i < 200 else None,
             "one.example" if i % 2 else "two.example", 0) for i in range(300)]
    odd = [(900, None, "kk", None, 0), (901, "12 34 !!", None, "one.example", 0), (902, sentence(5, "krtzguwö"), "Aa", None, 0)]
    docs = spark.createDataFrame(rows + odd, DOCS).withColumn("language", F.lit("x"))
    found = language.identify_languages(docs, "doc_id", F.col("text"), F.col("lang"), F.col("source"), F.lit("example"))
    by_id = {r.doc_id: r for r in found.collect()}
    assert all(by_id[i].language == ("Aa" if i % 2 else "kk") and by_id[i].accepted for i in range(300))
    assert (by_id[900].language, by_id[900].accepted) == ("kk", False)
    assert (by_id[901].language, by_id[901].accepted) == ("Aa", False)
    assert by_id[902].language == "kk"  # the text outweighs a wrong declaration
    unlabelled = language.identify_languages(docs, "doc_id", F.col("text"))
    assert unlabelled.where("accepted or language is not null").count() == 0 and unlabelled.count() == 303
    assert language.identify_languages(docs.limit(0), "doc_id", F.col("text"), F.col("lang")).count() == 0


def test_rare_languages_are_in_the_model(spark):
    docs = spark.range(0, 400_000, 1, 8).select(F.lit("some text").alias("t"), F.when(F.col("id") % 20_000 == 7, "rare").otherwise("common").alias("d"))
    assert language.fit_model(docs, F.col("t"), F.col("d")).languages == ["common", "rare"]


def test_rows_that_share_an_id_are_dropped_by_themselves(spark):
    import corpus_pipeline
    a, b, c = prose(90, 60), prose(91, 60), prose(92, 60)
    docs = table(spark, [(5, a), (5, a), (3, a), (7, b), (7, c), (7, "12 34"), (8, b), (9, c), (9, c)])
    kept = corpus_pipeline.without_near_copies(spark, docs.where("text != '12 34'"), "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(3, a), (7, b), (7, c)])
    known = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(r.text for r in known.where("doc_id = 7").collect()) == sorted([b, c])


def test_language_model_is_fitted_on_all_parts_of_a_sorted_table(spark, monkeypatch):
    monkeypatch.setattr(language, "FIT_ROWS", 100)
    docs = spark.range(0, 4000, 1, 8).select(F.lit("some text").alias("t"), F.floor(F.col("id") / 1000).cast("string").alias("d"))
    assert language.fit_model(docs, F.col("t"), F.col("d")).languages == ["0", "1", "2", "3"]


def test_junk_declarations_are_no_languages(spark):
    rows = [(i, prose(i, 30), ("en-US", "de", f"junk{i}", "{{lang}}")[i % 4]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.fit_model(docs, F.col("text"), language.known_code(F.col("lang"))).languages == ["de", "en"]


def test_changed_documents_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "ID_CELLS", 1)  # most documents share a bit with a changed one
    lines = [f"this is line number {i} of a text that other documents repeat word for word" for i in range(60)]
    docs = table(spark, [(i, "\n".join([prose(i, 20), *(lines[:5] if i % 3 == 0 else [])])) for i in range(300)], "repeats")
    found = {r.doc_id: r for r in line_dedup.without_repeated_blocks(docs).collect()}
    assert len(found) == 300
    for i, row in found.items():
        assert (row.repeats is not None) == (i % 3 == 0 and i > 0)
        assert (lines[0] in row.text) == (i == 0)
