"""Stored speed documents read back, and the approximate reports' error bounds."""

import json
import math
import re

from pyspark.sql import functions as F

from conftest import data_dir
from roadspeed.plans import index as index_plans
from roadspeed.plans import readings as plans
from roadspeed.sources.tables import read_table

TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})([+-])(\d{2})(\d{2})$")
LOC = re.compile(r"^(-?\d+(?:\.\d+)?),(-?\d+(?:\.\d+)?)$")


def reference_read(source):
    import calendar
    try:
        doc = json.loads(source)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    code, loc, speed, ts = (doc.get(k) for k in ("tmc_code", "location", "speed", "timestamp"))
    if not isinstance(code, int) or isinstance(code, bool) or not -2 ** 31 <= code < 2 ** 31:
        return None
    if not isinstance(loc, str) or not LOC.match(loc):
        return None
    if not isinstance(speed, (int, float)) or isinstance(speed, bool):
        return None
    m = TIME.match(ts) if isinstance(ts, str) else None
    if not m:
        return None
    y, mo, d, h, mi, s, sign, oh, om = m.groups()
    local = calendar.timegm((int(y), int(mo), int(d), int(h), int(mi), int(s)))
    offset = (int(oh) * 3600 + int(om) * 60) * (1 if sign == "+" else -1)
    lat, lon = (float(x) for x in LOC.match(loc).groups())
    return code, lat, lon, float(speed), (local - offset) * 1000


def test_read_speed_index_matches_reference(spark):
    root = data_dir("odd")
    got = {r["doc_id"]: (r["tmc_code"], r["lat"], r["lon"], r["speed"],
                         int(r["window_end"].timestamp() * 1000))
           for r in index_plans.read_speed_index(spark, root).collect()}
    want = {}
    for r in read_table(spark, root, "speed_index").collect():
        parsed = reference_read(r["source"])
        if parsed is not None:
            want[r["doc_id"]] = parsed
    assert got == want


def test_bulk_line_shape(spark):
    lines = index_plans.bulk_index_lines(spark, data_dir("sf0.001")).limit(5).collect()
    for r in lines:
        action, doc = json.loads(r["action"]), json.loads(r["doc"])
        assert action == {"index": {"_index": "traffic-speeds", "_id": r["id"]}}
        assert list(doc) == ["tmc_code", "location", "speed", "timestamp"]
        assert r["id"].startswith(f"{doc['tmc_code']}-")
        assert " " not in r["doc"]


def test_upsert_is_idempotent(spark):
    import tempfile
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = index_plans.index_upsert_by_window(spark, data_dir(), out=out).toPandas()
    second = index_plans.index_upsert_by_window(spark, data_dir(), out=out).toPandas()
    key = ["id"]
    assert first["id"].is_unique
    a = first.sort_values(key).reset_index(drop=True)
    b = second.sort_values(key).reset_index(drop=True)
    assert a.equals(b)


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    lo = values[max(1, math.ceil((q - 0.01) * n)) - 1]
    hi = values[min(n, math.ceil((q + 0.01) * n)) - 1]
    return lo <= v <= hi


def test_quantiles_within_rank_error(spark):
    root = data_dir()
    got = {r["tmc_code"]: r for r in plans.approx_segment_speed_quantiles(spark, root).collect()}
    speeds = {}
    for r in plans._valid(spark, root).select("tmc_code", "speed").collect():
        speeds.setdefault(r["tmc_code"], []).append(r["speed"])
    assert set(got) == set(speeds)
    for code, values in speeds.items():
        assert got[code]["n"] == len(values)
        assert _rank_ok(values, got[code]["p50"], 0.5)
        assert _rank_ok(values, got[code]["p85"], 0.85)


def test_distinct_counts_within_two_percent(spark):
    root = data_dir("sf0.1")
    valid = plans._valid(spark, root)
    exact = {r["day"]: r["n"] for r in valid.groupBy(
        F.to_date(F.timestamp_millis("timestamp")).alias("day"))
        .agg(F.count_distinct("mid", "tmc_code", "timestamp").alias("n")).collect()}
    for r in plans.approx_distinct_identities_daily(spark, root).collect():
        assert abs(r["identities"] - exact[r["day"]]) <= math.ceil(0.02 * exact[r["day"]])


def test_lag_quantiles_within_rank_error(spark):
    root = data_dir()
    got = {r["tmc_code"]: r for r in plans.approx_arrival_lag_quantiles(spark, root).collect()}
    lags = {}
    for r in plans._valid(spark, root).select("tmc_code", "timestamp", "arrived_at").collect():
        us = int(r["arrived_at"].timestamp() * 1_000_000)
        lags.setdefault(r["tmc_code"], []).append((us - r["timestamp"] * 1000) / 1e6)
    for code, values in lags.items():
        assert got[code]["n"] == len(values)
        assert _rank_ok(values, got[code]["p50_s"], 0.5)
        assert _rank_ok(values, got[code]["p99_s"], 0.99)


def test_distinct_segments_within_two_percent(spark):
    root = data_dir("sf0.1")
    exact = {}
    for r in plans._valid(spark, root).select("tmc_code", "timestamp").collect():
        exact.setdefault(r["timestamp"] // 3_600_000, set()).add(r["tmc_code"])
    rows = plans.approx_distinct_segments_hourly(spark, root).collect()
    assert len(rows) == len(exact)
    for r in rows:
        n = len(exact[int(r["hour"].timestamp()) // 3600])
        assert abs(r["segments"] - n) <= math.ceil(0.02 * n)


def test_late_drops_match_brute_force(spark, tmp_path):
    """Readings land in five files by arrival; each is a micro-batch."""
    import os
    from collections import Counter

    import pyarrow.parquet as pq

    from roadspeed.streaming import jobs
    table = pq.read_table(f"{data_dir()}/speed_readings.parquet").sort_by("arrived_at")
    folder = tmp_path / "speed_readings.parquet"
    folder.mkdir()
    want, best, size = Counter(), None, len(table) // 5 + 1
    for i in range(5):
        part = table.slice(i * size, size)
        pq.write_table(part, folder / f"{i}.parquet")
        os.utime(folder / f"{i}.parquet", (1_000_000 + i * 60, 1_000_000 + i * 60))
        rows = [r for r in part.drop(["seq", "arrived_at"]).to_pylist() if None not in r.values()]
        for r in rows:
            end = (r["timestamp"] // 300_000 + 1) * 300_000
            if best is not None and end <= best - 60_000:
                want[(r["tmc_code"], end)] += 1
        best = max([r["timestamp"] for r in rows] + [best or 0])
    got = {(r["tmc_code"], int(r["window_end"].timestamp() * 1000)): r["dropped"]
           for r in jobs.stream_late_drop_counts(spark, str(tmp_path), out=str(tmp_path / "out")).collect()}
    assert want and got == dict(want)


def test_document_type_checks(spark):
    from roadspeed.operators.documents import read_documents
    ts = '"timestamp":"2026-03-02T09:05:00+0100"'
    # Made-up stored documents: only "ok" is readable.
    rows = [("quoted_code", '{"tmc_code":"27944","location":"51.0,7.2","speed":40.0,' + ts + '}'),
            ("quoted_speed", '{"tmc_code":27944,"location":"51.0,7.2","speed":"40.0",' + ts + '}'),
            ("float_code", '{"tmc_code":27944.0,"location":"51.0,7.2","speed":40,' + ts + '}'),
            ("array_location", '{"tmc_code":27944,"location":[51.0,7.2],"speed":40,' + ts + '}'),
            ("colon_offset", '{"tmc_code":27944,"location":"51.0,7.2","speed":40,'
                             '"timestamp":"2026-03-02T09:05:00+01:00"}'),
            ("huge_code", '{"tmc_code":99999999999,"location":"51.0,7.2","speed":40,' + ts + '}'),
            ("truncated", '{"tmc_code":27944,"location":"51.0,7.2","spe'),
            ("ok", '{"tmc_code":27944,"location":"51.0,7.2","speed":40,' + ts + '}')]
    df = spark.createDataFrame([(i, None, s) for i, s in rows],
                               "doc_id string, indexed_at timestamp, source string")
    got = [(r["doc_id"], r["tmc_code"], r["lat"], r["lon"], r["speed"],
            int(r["window_end"].timestamp() * 1000)) for r in read_documents(df).collect()]
    assert got == [("ok", 27944, 51.0, 7.2, 40.0, 1772438700000)]
