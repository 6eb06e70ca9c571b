"""Several jobs on one event log; all rows are made up or come from the landed tables."""

from collections import Counter
from datetime import datetime

from conftest import data_dir
from roadspeed.functions.timefmt import parse_offset_time_ms
from roadspeed.plans import log, snapshots
from roadspeed.schemas import LOG_RECORDS, REJECTED_SNAPSHOTS
from roadspeed.sources.tables import table_path
from roadspeed.streaming import jobs


def values(spark, path):
    return Counter(bytes(r.value) for r in spark.read.schema(LOG_RECORDS).parquet(path).collect())


def test_producers_share_a_log(spark, tmp_path):
    root, path = data_dir("sf0.001"), str(tmp_path / "log")

    def ingest(run):
        snapshots.ingest_snapshots(spark, table_path(root, "flow_snapshots"), table_path(root, "tmc_locations"), path,
                                   str(tmp_path / "rejected"), str(tmp_path / f"ingest-{run}"), "available_now")

    def publish(run):
        log.publish_readings(spark, table_path(root, "speed_readings"), path, str(tmp_path / "invalid"), str(tmp_path / f"publish-{run}"))

    ingest(1)
    alone = values(spark, path)
    publish(1)
    both = values(spark, path)
    published = log.encode_event_messages(spark, root).count()
    assert sum(alone.values()) == snapshots.snapshot_events(spark, root).count() > 0
    assert both - Counter(bytes(r.value) for r in log.encode_event_messages(spark, root).collect()) == alone
    rejected = spark.read.schema(REJECTED_SNAPSHOTS).parquet(str(tmp_path / "rejected"))
    before = rejected.count()
    for run in (1, 2):  # once more, and with a checkpoint that knows of no progress
        publish(run)
        ingest(run)
        assert values(spark, path) == both
    assert spark.read.schema(REJECTED_SNAPSHOTS).parquet(str(tmp_path / "rejected")).count() == before

    rows = spark.read.schema(LOG_RECORDS).parquet(path).toPandas()
    assert len(rows) == sum(alone.values()) + published
    for _, own in rows.groupby("partition"):
        assert sorted(own.offset) == list(range(len(own)))
        assert own.sort_values("offset").seq.is_monotonic_increasing

    jobs.aggregate_log(spark, path, str(tmp_path / "documents"), str(tmp_path / "archive"), str(tmp_path / "aggregate"), trigger="available_now")
    found = spark.read.parquet(str(tmp_path / "documents"))
    assert found.count() > 0 and found.where("location is null or location = ''").count() == 0


def test_documents_of_a_shared_log(spark, tmp_path):
    root = data_dir("sf0.001")
    first = sorted(map(tuple, jobs.shared_log_to_index(spark, root, out=str(tmp_path)).collect()))
    assert sorted(map(tuple, jobs.shared_log_to_index(spark, root, out=str(tmp_path)).collect())) == first
    seen = {}
    for events in (snapshots.snapshot_events(spark, root), log.message_round_trip(spark, root)):
        for r in events.collect():
            seen.setdefault((r.tmc_code, r.timestamp // 300_000), []).append((r.speed, f"{r.lat},{r.lon}"))
    assert len(first) == len(seen)
    for code, location, speed, timestamp, n in first:
        events = seen[code, int(datetime.strptime(timestamp, "%Y-%m-%dT%H:%M:%S%z").timestamp()) // 300 - 1]
        assert n == len(events) and location in {place for _, place in events}
        assert abs(speed - sum(s for s, _ in events) / n) < 1e-9


def test_times_end_with_the_text(spark):
    texts = ["2026-03-02T09:01:00Z", "2026-03-02T09:01:00Z\n", "2026-03-02T09:01:00+0100\n"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_offset_time_ms("t").alias("ms")).collect()
    assert [r.ms is None for r in found] == [False, True, True]
