"""Log-based jobs against a plain Python model built from a reference decoder."""

import tempfile
from collections import defaultdict

import pytest

from conftest import data_dir
from roadspeed.plans import index as index_plans
from roadspeed.plans import log as log_plans
from roadspeed.plans import readings as readings_plans
from roadspeed.sources.tables import read_table
from roadspeed.streaming import jobs
from test_codec import reference_decode, reference_encode
from test_documents_approx import reference_read

WIDTH = 300_000


def java_double(x: float) -> str:
    r = repr(float(x))
    return r if ("e" in r or "." in r) else r + ".0"


def utc_label(end_ms: int) -> str:
    import datetime
    t = datetime.datetime.fromtimestamp(end_ms / 1000, datetime.timezone.utc)
    return t.strftime("%Y-%m-%dT%H:%M:%S+0000")


def decoded_events(spark, root):
    out = []
    for r in read_table(spark, root, "speed_log").collect():
        fields, _ = reference_decode(None if r["value"] is None else bytes(r["value"]))
        if fields is not None:
            out.append((r["seq"],) + fields)
    return sorted(out)


def documents_of(events):
    groups = defaultdict(list)
    for seq, mid, ts, lon, lat, speed, code in events:
        groups[(code, (ts // WIDTH + 1) * WIDTH)].append((seq, lat, lon, speed))
    docs = {}
    for (code, end), rows in groups.items():
        rows.sort()
        docs[(code, utc_label(end))] = (f"{java_double(rows[0][1])},{java_double(rows[0][2])}",
                                        sum(r[3] for r in rows) / len(rows))
    return docs


def spark_docs(df):
    return {(r["tmc_code"], r["timestamp"]): (r["location"], r["speed"]) for r in df.collect()}


def same_docs(got, want):
    assert set(got) == set(want)
    for k, (loc, speed) in want.items():
        assert got[k][0] == loc, k
        assert abs(got[k][1] - speed) <= 1e-9 * max(1.0, abs(speed)), k


@pytest.fixture(scope="module")
def model(spark):
    return decoded_events(spark, data_dir())


def test_aggregate_log_windows(spark, model):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    same_docs(spark_docs(log_plans.aggregate_log_windows(spark, data_dir(), out=out)),
              documents_of(model))


def test_aggregate_log_stream_emits_closed_windows(spark, model):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    mark = max(e[2] for e in model) - 60_000
    want = {k: v for k, v in documents_of(model).items()
            if int(__import__("calendar").timegm(
                __import__("time").strptime(k[1][:19], "%Y-%m-%dT%H:%M:%S"))) * 1000 <= mark}
    same_docs(spark_docs(jobs.aggregate_log_stream(spark, data_dir(), out=out)), want)


def test_backfill_applies_the_exact_late_rule(spark, model):
    kept, best = [], None
    for e in model:
        end = (e[2] // WIDTH + 1) * WIDTH
        if best is None or not (end - 1 <= best - 60_000):
            kept.append(e)
        best = e[2] if best is None else max(best, e[2])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    same_docs(spark_docs(log_plans.backfill_log_with_lateness(spark, data_dir(), out=out)),
              documents_of(kept))


def test_reconcile(spark, model):
    computed = {(c, int(__import__("calendar").timegm(__import__("time").strptime(
        t[:19], "%Y-%m-%dT%H:%M:%S"))) * 1000): v[1] for (c, t), v in documents_of(model).items()}
    latest = {}
    for r in read_table(spark, data_dir(), "speed_index").collect():
        parsed = reference_read(r["source"])
        if parsed is None:
            continue
        key = (parsed[0], parsed[4])
        rank = (r["indexed_at"], r["doc_id"])
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, parsed[3])
    got = {(r["tmc_code"], int(r["window_end"].timestamp() * 1000)): r
           for r in index_plans.index_log_reconcile(spark, data_dir()).collect()}
    assert set(got) == set(computed) | set(latest)
    for key, r in got.items():
        s = latest.get(key, (None, None))[1]
        c = computed.get(key)
        if s is None:
            assert r["status"] == "missing"
        elif c is None:
            assert r["status"] == "extra"
        else:
            want = "equal" if abs(s - c) <= 1e-9 * max(1.0, abs(c)) else "different"
            assert r["status"] == want, key


def test_partition_summary(spark):
    rows = sorted(((r["partition"], r["offset"], r["log_time"],
                    None if r["value"] is None else bytes(r["value"]))
                   for r in read_table(spark, data_dir("odd"), "speed_log").collect()),
                  key=lambda x: (x[0], x[1]))
    want = {}
    prev = None
    for p, o, t, v in rows:
        s = want.setdefault(p, {"messages": 0, "min_offset": o, "max_offset": o, "first_time": t,
                                "last_time": t, "undecodable": 0, "retries": 0})
        s["messages"] += 1
        s["min_offset"], s["max_offset"] = min(s["min_offset"], o), max(s["max_offset"], o)
        s["first_time"], s["last_time"] = min(s["first_time"], t), max(s["last_time"], t)
        s["undecodable"] += reference_decode(v)[0] is None
        s["retries"] += bool(prev and prev[0] == p and v is not None and prev[1] == v)
        prev = (p, v)
    got = {r["partition"]: {k: r[k] for k in want[r["partition"]]}
           for r in log_plans.log_partition_summary(spark, data_dir("odd")).collect()}
    assert got == want


def test_encode_and_round_trip_queries(spark):
    valid = {r["seq"]: r for r in readings_plans._valid(spark, data_dir("odd")).collect()}
    encoded = {r["seq"]: bytes(r["value"])
               for r in log_plans.encode_event_messages(spark, data_dir("odd")).collect()}
    assert set(encoded) == set(valid)
    fields = ("mid", "timestamp", "lon", "lat", "speed", "tmc_code")
    for seq, r in valid.items():
        assert encoded[seq] == reference_encode(*(r[f] for f in fields))
    back = {r["seq"]: tuple(r[f] for f in fields)
            for r in log_plans.message_round_trip(spark, data_dir("odd")).collect()}
    assert back == {seq: tuple(r[f] for f in fields) for seq, r in valid.items()}


def test_tsv_lines(spark):
    lines = {r["seq"]: r["line"] for r in log_plans.events_tsv_export(
        spark, data_dir("odd"), out=tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()}
    for r in readings_plans._valid(spark, data_dir("odd")).collect():
        assert lines[r["seq"]] == "\t".join([r["mid"], str(r["timestamp"]), java_double(r["lon"]),
                                             java_double(r["lat"]), java_double(r["speed"]),
                                             str(r["tmc_code"])])


def test_upsert_values(spark, model):
    import calendar
    import time as _time
    new = {}
    for (code, label), (loc, speed) in documents_of(model).items():
        end = calendar.timegm(_time.strptime(label[:19], "%Y-%m-%dT%H:%M:%S")) * 1000
        new[f"{code}-{end}"] = (code, loc, speed, label, "new")
    latest = {}
    for r in read_table(spark, data_dir(), "speed_index").collect():
        parsed = reference_read(r["source"])
        if parsed is None:
            continue
        import json
        key = f"{parsed[0]}-{parsed[4]}"
        rank = (r["indexed_at"], r["doc_id"])
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, (parsed[0], json.loads(r["source"])["location"], parsed[3],
                                  utc_label(parsed[4]), "kept"))
    want = {k: v[1] for k, v in latest.items()}
    want.update(new)
    got = {r["id"]: (r["tmc_code"], r["location"], r["speed"], r["timestamp"], r["origin"])
           for r in index_plans.index_upsert_by_window(
               spark, data_dir(), out=tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k][:2] == v[:2] and got[k][3:] == v[3:], k
        assert abs(got[k][2] - v[2]) <= 1e-9 * max(1.0, abs(v[2])), k


def test_archive_and_publish_rows(spark, model):
    import datetime
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = sorted(tuple(r)[:1] + tuple(r)[4:] for r in
                 log_plans.archive_log_to_table(spark, data_dir(), out=out).collect())
    want = sorted(e + (datetime.datetime.fromtimestamp(e[2] // 1000, datetime.timezone.utc).date(),)
                  for e in model)
    assert got == want
    valid = readings_plans._valid(spark, data_dir()).collect()
    fields = ("mid", "timestamp", "lon", "lat", "speed", "tmc_code")
    published = {r["seq"]: bytes(r["value"]) for r in log_plans.publish_readings_to_log(
        spark, data_dir(), out=tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()}
    assert published == {r["seq"]: reference_encode(*(r[f] for f in fields)) for r in valid}
