"""Input that lands again adds nothing; live jobs in several steps; all rows are made up."""

import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from roadspeed import schemas
from roadspeed.operators import snapshots, windows
from roadspeed.plans import index, log
from roadspeed.plans import snapshots as plans
from roadspeed.streaming import jobs

BODY = ('{"RWS":[{"RW":[{"mid":%s,"PBT":"2026-03-02T00:00:00Z","FIS":[{"FI":['
        '{"TMC":{"PC":%s},"CF":[{"SP":%s}]}]}]}]}]}')


def landed(spark, *bodies, status=200):
    return spark.createDataFrame([(i, None, "f", None, status, b) for i, b in enumerate(bodies)], schemas.FLOW_SNAPSHOTS)


@pytest.mark.parametrize("mid,pc,sp,reason", [
    ("1.50", "1", "2", None), ("true", "1", "2", "structure"), ('{"a":1}', "1", "2", "structure"),
    ('"m"', "[1]", "2", "structure"), ('"m"', "1", "true", "reading"), ('"m"', "7", "true", None)])
def test_value_types(spark, mid, pc, sp, reason):
    known = spark.createDataFrame([("1",)], "pc string")
    parsed = snapshots.parse_bodies(landed(spark, BODY % (mid, pc, sp)))
    assert snapshots.check_snapshots(parsed, known).first().reason == reason
    assert snapshots.valid_parsed(parsed, known).count() == (reason is None)


def test_numbers_stay_as_written(spark):
    rows = snapshots.flatten_entries(landed(spark, BODY % ("20.50", "01", "1e2"), BODY % ("20.50", "7", "1e2"), None, status=503))
    assert [tuple(r)[1:] for r in rows.collect()] == [("20.50", "2026-03-02T00:00:00Z", "7", "1e2")]


def test_bodies_are_not_shuffled(spark, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans.snapshot_events(spark, data_dir()).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert all("hashpartitioning(pc#" in line for line in shuffles)


def test_landing_again_adds_nothing(spark, tmp_path):
    def twice(name, run):
        """Rows after the table landed once, and after it landed again in another file."""
        landing = tmp_path / name
        landing.mkdir()
        counts = []
        for part in "ab":
            shutil.copy(f"{data_dir('sf0.001')}/{name}.parquet", landing / f"{part}.parquet")
            counts.append(run(str(landing), str(tmp_path / f"{name}-out")))
        assert counts[0] == counts[1] and counts[0][0] > 0

    def publish(landing, out):
        log.publish_readings(spark, landing, f"{out}/log", f"{out}/bad", f"{out}/checkpoint")
        return spark.read.parquet(f"{out}/log").count(), spark.read.parquet(f"{out}/bad").count()

    def archive(landing, out):
        log.archive_log(spark, landing, f"{out}/archive", f"{out}/checkpoint")
        return log.read_archive(spark, f"{out}/archive").count(), log.read_archive_quarantine(spark, f"{out}/archive").count()

    def ingest(landing, out):
        plans.ingest_snapshots(spark, landing, f"{data_dir('sf0.001')}/tmc_locations.parquet", f"{out}/log", f"{out}/bad",
                               f"{out}/checkpoint", "available_now")
        return (spark.read.parquet(f"{out}/log").count(),)

    twice("speed_readings", publish)
    twice("speed_log", archive)
    twice("flow_snapshots", ingest)


def test_raw_responses(spark, tmp_path):
    for name, body in {"1": BODY % ('"m"', "1", "2"), "2": BODY % ('"m"', "1", "\n 3"), "3": " ", "4": "{"}.items():
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "response.json").write_text(body)
    places = str(tmp_path / "places")
    spark.createDataFrame([("1", 1.0, 2.0, 0, None, None)], schemas.TMC_LOCATIONS).write.parquet(places)
    for _ in range(2):
        found = plans.ingest_responses(spark, str(tmp_path / "in"), places, r"/([0-9]+)/response", str(tmp_path / "out"))
        assert sorted(r.snapshot_id for r in found.collect()) == [1, 2]
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert {(r.snapshot_id, r.reason) for r in bad} == {(3, "parse"), (4, "parse")} and len(bad) == 2


def test_many_responses_are_one_batch(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(1001):
        (tmp_path / "in" / f"{i}.json").write_text(BODY % ('"m"', "1", "2"))
    places = str(tmp_path / "places")
    spark.createDataFrame([("1", 1.0, 2.0, 0, None, None)], schemas.TMC_LOCATIONS).write.parquet(places)
    found = plans.ingest_responses(spark, str(tmp_path / "in"), places, r"/([0-9]+)[.]json", str(tmp_path / "out"))
    assert sorted(r.snapshot_id for r in found.collect()) == list(range(1001))
    assert len(list((tmp_path / "out" / "log").glob("producer=*/batch=*"))) == 1


def test_history_keeps_old_places(spark):
    places = spark.createDataFrame([("1", 1.0, 1.0, 0, None, None), ("1", 2.0, 2.0, 1772409600000, None, None),
                                    ("1", 3.0, 3.0, 1772409600001, None, None), ("2", 4.0, 4.0, 1772409600001, None, None)] * 2,
                                   schemas.TMC_LOCATIONS)
    parsed = snapshots.parse_bodies(landed(spark, BODY % ('"m"', "1", "5"), BODY % ('"m"', "2", "5")))
    assert [(r.snapshot_id, r.lat, r.version) for r in snapshots.events_as_of(parsed, places).collect()] == [(0, 2.0, 1772409600000)]


def test_added_segments_complete_the_log(spark, tmp_path):
    root = data_dir()
    events = Counter(r.tmc_code for r in plans.snapshot_events(spark, root).collect())
    first = spark.read.parquet(f"{root}/tmc_locations.parquet").groupBy("pc").agg(F.min("version").alias("v")).collect()
    new = {r.pc for r in first if r.v >= 1740873600000}
    for _ in range(2):
        added = plans.publish_added_segments(spark, root, out=str(tmp_path)).collect()
        assert {r.pc for r in added} <= new
        assert len(added) == sum(n for code, n in events.items() if str(code) in new or f"{code:05d}" in new)


def test_index_and_log_formats(spark, tmp_path):
    root = data_dir()
    json_index = jobs.live_ingest_to_index(spark, root, out=str(tmp_path / "a"))
    parquet_index = jobs.live_ingest_to_index(spark, root, "parquet", None, "parquet", out=str(tmp_path / "b"))
    found = Counter(map(tuple, json_index.collect()))
    assert found == Counter(map(tuple, parquet_index.collect()))
    documents = plans.snapshots_to_speed_documents(spark, root, out=str(tmp_path / "c"))
    everything = {(r.tmc_code, r.timestamp): (r.location, round(r.speed, 9)) for r in documents.collect()}
    last = plans.snapshot_events(spark, root).agg(F.max("timestamp")).first()[0] - 60_000
    closed = {k: v for k, v in everything.items() if _millis(k[1]) <= last}
    assert {(c, t): (place, round(s, 9)) for c, place, s, t in found} == closed


def _millis(text):
    from datetime import datetime
    return int(datetime.strptime(text, "%Y-%m-%dT%H:%M:%S%z").timestamp() * 1000)


def test_live_map_keeps_the_newest_closed_window(spark, tmp_path):
    root = data_dir()
    events = log.decode_event_messages(spark, root).toPandas()
    events["end"] = (events.timestamp // 300_000 + 1) * 300_000
    closed = events[events.end <= events.timestamp.max() - 60_000]
    newest = closed[closed.end == closed.groupby("tmc_code").end.transform("max")].sort_values("seq")
    want = {code: (g.end.iloc[0], len(g), g.lat.iloc[0], round(g.speed.mean(), 6)) for code, g in newest.groupby("tmc_code")}
    for _ in range(2):
        rows = jobs.current_segment_speeds(spark, root, out=str(tmp_path)).collect()
        assert {r.tmc_code: (int(r.window_end.timestamp() * 1000), r.n, r.lat, round(r.speed, 6)) for r in rows} == want


def test_rolled_up_index(spark, tmp_path):
    first = {tuple(r)[:4]: r.docs for r in index.rollup_speed_index(spark, data_dir(), out=str(tmp_path)).collect()}
    again = index.rollup_speed_index(spark, data_dir(), out=str(tmp_path)).collect()
    assert {tuple(r)[:4]: r.docs for r in again} == first
    stored = index.read_speed_index(spark, data_dir()).select("tmc_code", "window_end").distinct()
    assert sum(first.values()) == stored.count()
    assert all(t[14:19] == "00:00" for _, _, _, t in first if t <= "2026-03-09T00:00:00+0000")


def test_forecast_uses_only_the_past(spark):
    from roadspeed.plans.readings import segment_window_speeds
    cut = "2026-03-14T00:00:00Z"
    found = segment_window_speeds(spark, data_dir())
    rows = windows.forecast_speeds(found, cut).toPandas()
    assert len(rows) > 1000 and rows.predicted.notna().all()
    assert (rows.predicted - rows.speed).abs().mean() <= 0.95 * (rows.usual - rows.speed).abs().mean()
    later = F.col("window_end") > F.to_timestamp(F.lit(cut))
    changed = windows.forecast_speeds(found.withColumn("speed", F.when(later, 0.0).otherwise(F.col("speed"))), cut).toPandas()
    key = ["tmc_code", "window_end"]
    both = rows.merge(changed, on=key)
    assert len(both) == len(rows) and (both.predicted_x - both.predicted_y).abs().max() < 1e-6
