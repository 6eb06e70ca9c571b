"""Snapshot reports and jobs against the plain Python reading of the ingest rules."""

import tempfile
from collections import Counter, defaultdict

import pytest

import reference_snapshots as ref
from conftest import data_dir
from roadspeed.plans import snapshots as plans
from roadspeed.sources.tables import read_table
from test_log_brute_force import java_double, same_docs, spark_docs, utc_label


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def model(spark, request):
    root = data_dir(request.param)
    locations = read_table(spark, root, "tmc_locations").collect()
    latest = {}
    for r in locations:
        if r["pc"] not in latest or r["version"] > latest[r["pc"]][0]:
            latest[r["pc"]] = (r["version"], r["lat"], r["lon"])
    dimension = {pc: (v[1], v[2]) for pc, v in latest.items()}
    rows = sorted((r.asDict() for r in read_table(spark, root, "flow_snapshots").collect()),
                  key=lambda r: r["snapshot_id"])
    checked = {r["snapshot_id"]: ref.check(r, set(dimension)) for r in rows}
    valid = [r for r in rows if checked[r["snapshot_id"]][0] is None]
    return root, dimension, rows, checked, valid


def test_events(spark, model):
    root, dimension, _, _, valid = model
    want = Counter((r["snapshot_id"],) + e for r in valid for e in ref.events(r, dimension))
    got = Counter(tuple(r) for r in plans.snapshot_events(spark, root).collect())
    assert got == want


def test_unmatched_and_coverage(spark, model):
    root, dimension, _, _, valid = model
    items, snaps = Counter(), defaultdict(set)
    coverage = {}
    for r in valid:
        roadways, fi = ref.walk(r)
        known = sum(1 for i in fi if i[2] in dimension)
        coverage[r["snapshot_id"]] = (len(roadways), len(fi), known, len(fi) - known,
                                      len(ref.events(r, dimension)))
        for i in fi:
            if i[2] not in dimension:
                items[i[2]] += 1
                snaps[i[2]].add(r["snapshot_id"])
    got = {r["pc"]: (r["items"], r["snapshots"]) for r in plans.unmatched_flow_items(spark, root).collect()}
    assert got == {pc: (n, len(snaps[pc])) for pc, n in items.items()}
    got = {r["snapshot_id"]: tuple(r)[1:] for r in plans.snapshot_segment_coverage(spark, root).collect()}
    assert got == coverage


def test_publish_lag_and_quarantine(spark, model):
    root, _, rows, checked, valid = model
    want = Counter()
    for r in valid:
        fetched_us = int(r["fetched_at"].timestamp() * 1_000_000)
        for mid, ms in ref.walk(r)[0]:
            want[(r["snapshot_id"], mid, ms, (fetched_us - ms * 1000) / 1e6)] += 1
    got = Counter((r["snapshot_id"], r["mid"], int(r["published"].timestamp() * 1000), r["lag_s"])
                  for r in plans.snapshot_publish_lag(spark, root).collect())
    assert got == want
    rejected = {r["snapshot_id"]: r["reason"] for r in plans.ingest_quarantine_report(spark, root).collect()}
    assert rejected == {i: c[0] for i, c in checked.items() if c[0] is not None}


def test_snapshots_to_documents(spark, model):
    root, dimension, _, _, valid = model
    groups = defaultdict(list)
    for r in valid:
        for pos, (mid, ms, lon, lat, speed, code) in enumerate(ref.events(r, dimension)):
            groups[(code, (ms // 300_000 + 1) * 300_000)].append(((r["snapshot_id"], pos), lat, lon, speed))
    want = {}
    for (code, end), evs in groups.items():
        evs.sort()
        want[(code, utc_label(end))] = (f"{java_double(evs[0][1])},{java_double(evs[0][2])}",
                                        sum(e[3] for e in evs) / len(evs))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    same_docs(spark_docs(plans.snapshots_to_speed_documents(spark, root, out=out)), want)


def test_ingest_records(spark, model):
    from test_codec import reference_encode
    root, dimension, _, _, valid = model
    want = Counter((r["snapshot_id"], reference_encode(*e)) for r in valid
                   for e in ref.events(r, dimension))
    got = Counter((r["snapshot_id"], bytes(r["value"]))
                  for r in plans.ingest_snapshot_files(spark, root).collect())
    assert got == want
