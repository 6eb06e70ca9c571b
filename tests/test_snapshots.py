"""Snapshot parsing, validation, flattening and events."""

import json

import pytest
from pyspark.sql import functions as F

import reference_snapshots
from conftest import data_dir
from roadspeed import schemas
from roadspeed.operators import segments, snapshots
from roadspeed.plans import snapshots as plans
from roadspeed.sources.tables import read_table

# A made-up response: two readings in one item, an unknown segment, quoted numbers, a
# non-UTC offset, an empty CF and an unknown segment without CF.
SAMPLE = {"RWS": [{"RW": [
    {"mid": "m-a", "PBT": "2018-03-01T08:01:00Z", "FIS": [{"FI": [
        {"TMC": {"PC": 41201}, "CF": [{"SP": 30.0}, {"SP": 50.0}]},
        {"TMC": {"PC": 99999}, "CF": [{"SP": 10.0}]},
        {"TMC": {"PC": "41202"}, "CF": [{"SP": "20.5"}]}]}]},
    {"mid": "m-b", "PBT": "2018-03-01T09:05:00+0100", "FIS": [{"FI": [
        {"TMC": {"PC": 41201}, "CF": [{"SP": 60.0}]},
        {"TMC": {"PC": 41203}, "CF": []},
        {"TMC": {"PC": 88888}}]}]}]}]}

DIMENSION = [("41201", 52.50110, 13.30220, 1, None, "+"), ("41202", 52.52330, 13.31440, 1, None, "+"),
             ("41203", 52.50250, 13.28870, 1, None, "+"), ("41204", 52.48810, 13.29660, 1, None, "-"),
             ("41205", 52.51370, 13.27330, 1, None, "-")]


def _snapshots(spark, bodies):
    rows = [(i, None, f"landing/{i}.json", "0,0;1,1", 200 if b != "FETCH" else 503,
             None if b == "FETCH" else b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "snapshot_id long, fetched_at timestamp, source_file string, "
                                     "bbox string, http_status int, body string")
    return df.withColumn("fetched_at", F.to_timestamp(F.lit("2018-03-01T08:02:00Z")))


def _dimension(spark):
    return spark.createDataFrame(DIMENSION, schemas.TMC_LOCATIONS)


def test_sample_events(spark):
    parsed = snapshots.parse_bodies(_snapshots(spark, [json.dumps(SAMPLE)]))
    dim = segments.latest_segments(_dimension(spark))
    events = snapshots.events_of(snapshots.valid_parsed(parsed, dim), dim)
    got = sorted((r["mid"], r["timestamp"], r["lon"], r["lat"], r["speed"], r["tmc_code"])
                 for r in events.collect())
    assert got == sorted([
        ("m-a", 1519891260000, 13.30220, 52.5011, 30.0, 41201),
        ("m-a", 1519891260000, 13.30220, 52.5011, 50.0, 41201),
        ("m-a", 1519891260000, 13.3144, 52.5233, 20.5, 41202),
        ("m-b", 1519891500000, 13.30220, 52.5011, 60.0, 41201)])


# Made-up bodies, each breaking one ingest rule (or none), with the expected reason.
RULE_CASES = [
    ("FETCH", "fetch"), ("", "parse"), ('{"RWS":[', "parse"), ("[1]", "parse"),
    ("{}", "structure"), ('{"RWS":3}', "structure"), ('{"RWS":[{}]}', "structure"),
    ('{"RWS":[{"RW":[{"PBT":"2018-03-01T08:01:00Z","FIS":[]}]}]}', "structure"),
    ('{"RWS":[{"RW":[{"mid":"x","PBT":"2018-03-01T08:01:00Z","FIS":[{"FI":[{"TMC":{}}]}]}]}]}', "structure"),
    ('{"RWS":[{"RW":[{"mid":"x","PBT":"2018-03-01T08:01:00.5Z","FIS":[]}]}]}', "time"),
    ('{"RWS":[{"RW":[{"mid":"x","PBT":"2018-03-01T08:01:00","FIS":[]}]}]}', "time"),
    ('{"RWS":[{"RW":[{"mid":"x","PBT":"2018-03-01T08:01:00Z","FIS":[{"FI":[{"TMC":{"PC":41201}}]}]}]}]}', "reading"),
    ('{"RWS":[{"RW":[{"mid":"x","PBT":"2018-03-01T08:01:00Z","FIS":[{"FI":[{"TMC":{"PC":41201},"CF":[{}]}]}]}]}]}', "reading"),
    ('{"RWS":[{"RW":[{"mid":"x","PBT":"2018-03-01T08:01:00Z","FIS":[{"FI":[{"TMC":{"PC":"041201"}}]}]}]}]}', None),
    ('{"RWS":[]}', None),
    (json.dumps(SAMPLE), None),
]


def test_rules_in_order(spark):
    df = _snapshots(spark, [b for b, _ in RULE_CASES])
    checked = snapshots.check_snapshots(snapshots.parse_bodies(df),
                                        segments.latest_segments(_dimension(spark)))
    got = {r["snapshot_id"]: (r["reason"], r["valid"], r["events"]) for r in checked.collect()}
    for i, (_, reason) in enumerate(RULE_CASES):
        assert got[i][0] == reason, RULE_CASES[i]
        assert got[i][1] == (reason is None)
    assert got[len(RULE_CASES) - 1][2] == 4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_snapshots_match_reference_rules(spark, folder):
    root = data_dir(folder)
    got = {r["snapshot_id"]: (r["reason"], r["events"]) for r in plans.parse_snapshots(spark, root).collect()}
    known = {r["pc"] for r in read_table(spark, root, "tmc_locations").select("pc").distinct().collect()}
    rows = [r.asDict() for r in read_table(spark, root, "flow_snapshots").collect()]
    assert len(got) == len(rows)
    for row in rows:
        assert got[row["snapshot_id"]] == reference_snapshots.check(row, known), row["snapshot_id"]


def test_events_count_agrees(spark):
    root = data_dir("odd")
    total = plans.parse_snapshots(spark, root).agg(F.sum("events")).first()[0]
    assert plans.snapshot_events(spark, root).count() == total
    assert plans.ingest_snapshot_files(spark, root).count() == total


def _raw_text(v):
    if v is None:
        return None
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return v


def reference_flatten(rows):
    """Speed entries of parseable bodies with the literal text of every scalar."""
    out = []
    for r in rows:
        if r["http_status"] != 200 or r["body"] is None:
            continue
        try:
            doc = json.loads(r["body"], parse_float=lambda s: s, parse_int=lambda s: s)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("RWS"), list):
            continue
        for a in doc["RWS"]:
            for w in (a.get("RW") or []) if isinstance(a, dict) else []:
                if not isinstance(w, dict):
                    continue
                for f in w.get("FIS") or []:
                    for i in (f.get("FI") or []) if isinstance(f, dict) else []:
                        if not isinstance(i, dict):
                            continue
                        tmc = i.get("TMC")
                        pc = tmc.get("PC") if isinstance(tmc, dict) else None
                        for c in i.get("CF") or []:
                            sp = c.get("SP") if isinstance(c, dict) else None
                            out.append((r["snapshot_id"], _raw_text(w.get("mid")),
                                        _raw_text(w.get("PBT")), _raw_text(pc), _raw_text(sp)))
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flatten_keeps_literal_text(spark, folder):
    root = data_dir(folder)
    got = sorted((tuple(r) for r in plans.flatten_flow_items(spark, root).collect()), key=str)
    rows = [r.asDict() for r in read_table(spark, root, "flow_snapshots").collect()]
    assert got == reference_flatten(rows)


def test_ingest_with_box_keeps_only_segments_inside(spark):
    import tempfile

    from roadspeed.plans.readings import DEFAULT_BOX
    from roadspeed.sources.tables import table_path
    root = data_dir()
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    plans.ingest_snapshots(spark, table_path(root, "flow_snapshots"),
                           table_path(root, "tmc_locations"), f"{out}/log", f"{out}/quarantine",
                           f"{out}/checkpoint", trigger="available_now", box=DEFAULT_BOX)
    records = spark.read.parquet(f"{out}/log").count()
    boxed = plans.snapshot_events(spark, root, box=DEFAULT_BOX).count()
    assert 0 < records == boxed < plans.snapshot_events(spark, root).count()
    rejected = spark.read.parquet(f"{out}/quarantine").count()
    assert rejected == plans.ingest_quarantine_report(spark, root).count()


def test_continuous_ingest_then_restart(spark):
    import tempfile

    from roadspeed.sources.tables import table_path
    root = data_dir("odd")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    args = (spark, table_path(root, "flow_snapshots"), table_path(root, "tmc_locations"),
            f"{out}/log", f"{out}/quarantine", f"{out}/checkpoint")
    query = plans.ingest_snapshots(*args, trigger="1 second", wait=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    first = spark.read.parquet(f"{out}/log").count()
    assert first == plans.snapshot_events(spark, root).count()
    plans.ingest_snapshots(*args, trigger="available_now")
    assert spark.read.parquet(f"{out}/log").count() == first


def test_fail_mode_stops_at_the_first_rejected_snapshot(spark):
    import tempfile

    from roadspeed.sources.tables import table_path
    root = data_dir()
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(Exception, match="rejected"):
        plans.ingest_snapshots(spark, table_path(root, "flow_snapshots"),
                               table_path(root, "tmc_locations"), f"{out}/log",
                               f"{out}/quarantine", f"{out}/checkpoint",
                               trigger="available_now", on_error="fail")
