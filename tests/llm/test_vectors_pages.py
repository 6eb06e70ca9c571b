"""Vector search and near-dedup, personal data, archives and address lists on made-up rows."""

import glob
import gzip

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadspeed.llm import pii, search, url_filter, vector_dedup, warc

VECTORS = "id long, vector array<double>"


def vectors(n=600, d=24):
    random = np.random.default_rng(4)
    rows = random.standard_normal((n, d))
    rows[100:160] = rows[100] + 0.1 * random.standard_normal((60, d))  # a group of near copies
    rows[200:230] = rows[200]
    odd = [None, [], [0.0] * d, [None] * d, [float("nan")] * d, [float("inf")] + [1.0] * (d - 1), [1.0, 2.0], [1e300] * d]
    return [(i, r) for i, r in enumerate([*rows.tolist(), *odd])]


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "TILE_ROWS", 100)
    monkeypatch.setattr(search, "BLOCK_ROWS", 7)
    monkeypatch.setattr(search, "FAN_IN", 3)
    rows = [r for r in vectors() if r[1] != [1e300] * 24]
    df = spark.createDataFrame(rows, VECTORS).select("id", search.scaled(F.col("vector"), 16).alias("vector"), F.lit(1).alias("rank"))
    whole = {i: np.floor(np.array([*v, *[0.0] * (24 - len(v))]) * 16).astype(int) for i, v in rows
             if v is not None and None not in v and np.isfinite(v).all()}
    found = {}
    for r in sorted(search.top_k(df.where("id % 20 = 0"), df, 10).collect()):
        assert r.rank == len(found.setdefault(r.query_id, [])) + 1
        found[r.query_id].append((-r.score, r.id))
    assert found == {q: sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:10] for q in whole if q % 20 == 0}
    assert search.top_k(df, df.limit(0)).count() == search.top_k(df.limit(0), df).count() == 0


def test_products_beyond_double_precision():
    big = np.array([[2 ** 30 + 1, 3], [2 ** 62, 2 ** 62]])
    assert search.products(big[:1], big[:1])[0, 0] == (2 ** 30 + 1) ** 2 + 9
    assert search.products(big[1:], big[1:])[0, 0] == 2 ** 63 - 1


@pytest.mark.parametrize("leaf,chunk", [(1000, 2000), (60, 25)])
def test_near_vectors_equal_brute_force(spark, monkeypatch, leaf, chunk):
    monkeypatch.setattr(vector_dedup, "LEAF_ROWS", leaf)
    monkeypatch.setattr(vector_dedup, "CHUNK_ROWS", chunk)
    rows = vectors()
    df = spark.createDataFrame(rows, VECTORS).withColumn("leaf", F.lit(1))
    units = {}
    for i, v in rows:
        if v and None not in v and np.isfinite(v).all() and any(v):
            x = np.array([*v, *[0.0] * (24 - len(v))]) / max(map(abs, v))
            units[i] = x / np.linalg.norm(x)
    ids = np.array(list(units))
    near = np.array(list(units.values())) @ np.array(list(units.values())).T >= 0.9
    group = ids.copy()
    for _ in range(10):
        group = np.array([group[r].min() for r in near])
    want = {i: (0, i) for i, _ in rows} | {int(i): (int(r.sum()) - 1, int(g)) for i, r, g in zip(ids, near, group)}
    found = {r.id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicates(df).collect()}
    assert found == want
    assert vector_dedup.near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("chunk", [2000, 1])
def test_chain_of_near_vectors_is_one_group(spark, monkeypatch, chunk):
    monkeypatch.setattr(vector_dedup, "CHUNK_ROWS", chunk)
    # 1 and 2 are both near 3, but not near each other.
    rows = [(i, [float(np.cos(a)), float(np.sin(a))]) for i, a in ((1, 0.0), (3, 0.4), (2, 0.8), (4, 2.0))]
    found = vector_dedup.near_duplicates(spark.createDataFrame(rows, "id long, vector array<double>")).collect()
    assert {r.id: (r.n_links, r.component_id) for r in found} == {1: (1, 1), 2: (1, 1), 3: (2, 1), 4: (0, 4)}


# The addresses, numbers and cards below are made up for the test.
PHONE, CARD = "+1 (555) 010-3824", "4111111111111111"


def test_patterns_and_field(spark):
    filler = [f"Call +1 (555) 010-{n} or write a.b{n}@mail.example.com from 10.0.{n % 250}.7, card {CARD}, then {n} times." for n in range(1000, 1060)]
    texts = filler + [f"Cards {CARD} {CARD} here", f"Phone {PHONE} {CARD}.", None, "", "a" * 200_000 + "@", "1" * 100_000,
                      "In 1999 there were 300 roads and 12.5 km of 4 lanes", "x@y, @z.com, 1.2.3.256 +12 4111111111111112"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit(1))
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end], s.pattern) for s in r.spans] for r in pii.find_personal_data(docs).collect()}
    assert found[0] == [("email", "a.b1000@mail.example.com", True), ("ip", "10.0.0.7", True), ("card", CARD, True),
                        ("phone", "+1 (555) 010-1000", True)]
    n = len(filler)
    assert ("card", CARD, False) in found[n] and len(found[n]) == 2  # a space joins them, so the pattern has neither
    assert all(not found[n + i] for i in range(2, 8))
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_skip_links_find_second_mentions():
    # Made-up numbers: other forms of one mentioned before, and order numbers.
    random = np.random.default_rng(5)
    numbers = [f"{a}-{b:04}" for a, b in zip(random.integers(100, 999, 300), random.integers(0, 9999, 300))]
    filler = [f"Call +1 555-{n} or write a{n}@mail.example.com from 10.0.{i % 250}.7 about order {10 ** 9 + 7919 * i} of {i} roads" for i, n in enumerate(numbers)]
    field = pii.SkipChain.fit([pii.Graph.of(t, pii.pattern_spans(t)) for t in filler])
    alone = pii.SkipChain(field.looks, field.chain, np.zeros_like(field.skip))
    for second in ("5550103824", "555-010-3824"):
        text = f"Call +1 555-010-3824 by day, and at night {second}; that is for order 8850103999, and again 8850103999."
        known = pii.pattern_spans(text)
        assert [(k, text[a:b]) for k, a, b in field.spans(text, known)] == [(3, second)]
        assert alone.spans(text, known) == []


def test_email_span_is_leftmost():
    import re
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for text in ("a@b.c@d.e", "a@b@c.de", "@a.b x.@-.-", "a@b..c d@e.f.", "é.a@b.cé", "a@b.c.d@e.f-g@h.i"):
        assert [s[1:] for s in pii.pattern_spans(text) if s[0] == 0] == [m.span() for m in plain.finditer(text)]


def test_archive_round_trip_and_salvage(spark, tmp_path):
    # The damage is done on purpose.
    html = {1: "<p>é</p>", 2: "", 3: None, 4: "<p>é</p>", 5: "WARC/1.1\r\n\r\n" * 3, 6: "x" * 300_000, 7: "<p>é</p>"}
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\r\nX: y" if i != 5 else None, h) for i, h in html.items()],
                                  "page_id long, url string, html string").withColumn("type", F.lit(1))
    warc.write_archives(pages.coalesce(1), str(tmp_path / "a"))
    rows = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(rows) == 7 and all(r.error is None for r in rows.values())
    for i, text in html.items():
        r, data = rows[f"<urn:page:{i}>"], (text or "").encode()
        first = min(j for j, t in html.items() if (t or "") == (text or ""))
        assert (r.payload_length, r.payload_digest) == (len(data), warc.digest(data))
        assert (r.type, r.refers_to, r.payload) == (("response", None, data) if i == first else ("revisit", f"<urn:page:{first}>", None))
    [file] = glob.glob(str(tmp_path / "a" / "part-*"))
    whole = open(file, "rb").read()
    assert gzip.decompress(whole).count(b"WARC-Record-ID") == 7  # any gzip reader can read it
    good = [r for r in warc.salvage(whole) if "error" not in r]
    hurt = bytearray(whole)
    hurt[good[2]["offset"] + 40] ^= 255
    found = list(warc.salvage(b"junk" + bytes(hurt)[:-30]))
    gaps = [r for r in found if "error" in r]
    assert [r["record_id"] for r in found if "error" not in r] == [r["record_id"] for i, r in enumerate(good) if i not in (2, 6)]
    assert (gaps[0]["offset"], gaps[0]["length"]) == (0, 4) and len(gaps) == 3
    plain = gzip.decompress(whole)
    cut = plain.replace(b"Content-Length: ", b"Content-Length: 9", 1)
    assert len([r for r in warc.salvage(cut) if "error" not in r]) >= 6


def test_salvage_within_members():
    # The pages are made up and damaged on purpose.
    def ids(archive):
        return [r["record_id"][10:-1] for r in warc.salvage(archive) if "error" not in r]

    random = np.random.default_rng(1)
    payloads = [random.bytes(50_000).hex().encode() for _ in range(6)]
    records = [warc.record(i, None, p, None, "2024-01-01T00:00:00Z") for i, p in enumerate(payloads)]
    hurt = records[2].replace(payloads[2][:20], b"x" * 20)
    member = gzip.compress(b"".join([*records[:2], hurt, *records[3:]]), mtime=0)
    assert ids(member) == ["0", "1", "3", "4", "5"]
    assert [r["error"] for r in warc.salvage(member) if "error" in r] == ["digest"]
    whole = gzip.compress(b"".join(records), mtime=0)
    assert ids(whole[:len(whole) * 3 // 4]) == ["0", "1", "2", "3"]
    assert ids(whole[:-8] + bytes(8)) == ["0", "1", "2", "3", "4", "5"]  # only the checksum is wrong


def test_records_with_very_long_headers():
    archive = gzip.compress(warc.record(1, "data:," + "é" * 30_000, b"page", None, "2024-01-01T00:00:00Z"))
    assert [r.get("payload") for r in warc.salvage(archive)] == [b"page"]


def test_address_lists(spark):
    at = "timestamp'2025-0%d-01 00:00:00'"
    entries = spark.sql("select * from values " + ", ".join(
        f"('{p}', '{c}', {at % m}, {on})" for p, c, m, on in [
            ("Bad.example", "ads", 2, "true"), ("bad.example", "ads", 4, "false"), ("www.bad.example/", "ads", 6, "true"),
            ("ok.example/x/y", "malware", 1, "true"), ("com", "all", 9, "true")]) + " as t(pattern, category, changed_at, listed)")
    urls = [("http://a.bad.example/p", 1, 0), ("http://a.bad.example/p", 2, 1), ("http://a.bad.example/p", 4, 0),
            ("https://u@BAD.example:80?q", 7, 1), ("http://notbad.example/", 7, 0), ("http://ok.example/x/y/z?k", 3, 1),
            ("http://ok.example/x/yz", 3, 0), ("junk", 3, 0), ("http://h.com/" + "a/" * 5000, 9, 1), ("http://a.bad.example/p", 2, 1)]
    captures = spark.sql("select * from values " + ", ".join(f"('{u}', {at % m}, {want})" for u, m, want in urls)
                         + ", (null, now(), 0), ('http://bad.example', null, 0) as t(url, fetched_at, want)").withColumn("matches", F.lit(1))
    found = url_filter.judge_captures(captures, entries, period=40 * 86400)
    assert found.count() == 12 and found.where("blocked != (want = 1)").count() == 0
    assert url_filter.judge_captures(captures.limit(0), entries).count() == 0
    assert url_filter.judge_captures(captures, entries.limit(0)).where("blocked").count() == 0


def test_gaps_of_archives_are_listed(spark, tmp_path):
    from roadspeed.llm import queries
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", f"<p>page {i}</p>" * 50) for i in range(6)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "files"))
    assert queries._archived(spark, str(tmp_path / "files"), str(tmp_path / "none")).count() == 6
    [file] = glob.glob(str(tmp_path / "files" / "part-*"))
    data = bytearray(open(file, "rb").read())
    data[len(data) // 2:len(data) // 2 + 20] = bytes(20)  # damaged on purpose
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "archive").write_bytes(data)
    assert 0 < queries._archived(spark, str(tmp_path / "damaged"), str(tmp_path / "gaps")).count() < 6
    assert spark.read.parquet(str(tmp_path / "gaps")).count() > 0


def test_top_level_domains_and_ip_addresses(spark):
    entries = spark.createDataFrame([("www.com", "a"), ("www.bad.example", "b"), ("[2001:db8::1]", "c")], "pattern string, category string")
    entries = entries.selectExpr("*", "timestamp'2020-01-01' as changed_at", "true as listed")
    urls = ["https://news.example.com/a", "http://www.com/", "http://bad.example/x", "http://[2001:db8::1]:80/x"]
    captures = spark.createDataFrame([(u,) for u in urls], "url string").selectExpr("url", "timestamp'2021-01-01' as fetched_at")
    found = {r.url: r.blocked for r in url_filter.judge_captures(captures, entries).collect()}
    assert [found[u] for u in urls] == [False, True, True, True]
