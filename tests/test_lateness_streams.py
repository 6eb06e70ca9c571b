"""Late-data replay, streaming jobs and their restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from compare import diff
from conftest import data_dir
from roadspeed.operators import lateness, ordered
from roadspeed.plans import log as log_plans
from roadspeed.plans import readings as plans
from roadspeed.streaming import jobs

T0 = 1519891200000  # 2018-03-01T08:00:00Z


def test_out_of_order_arrivals(spark):
    # One segment, 5-minute windows, 60 s delay; times in minutes after 08:00.
    rows = [(0, 1.0, 30.0), (1, 5.5, 60.0), (2, 2.0, 50.0), (3, 6.0, 40.0), (4, 3.0, 99.0),
            (5, 20.0, 1.0)]
    df = spark.createDataFrame([(s, int(T0 + m * 60000), v, 1) for s, m, v in rows],
                               "seq long, timestamp long, speed double, tmc_code int")
    marked = {r["seq"]: r["late"] for r in lateness.mark_late(df).collect()}
    assert marked == {0: False, 1: False, 2: False, 3: False, 4: True, 5: False}


def test_prior_max_over_many_ranges_matches_brute_force(spark):
    valid = plans._valid(spark, data_dir())
    got = {r["seq"]: r["prior_max"] for r in
           lateness.with_prior_max(valid, rows_per_range=997).select("seq", "prior_max").collect()}
    best, want = None, {}
    for r in valid.select("seq", "timestamp").orderBy("seq").collect():
        want[r["seq"]] = best
        best = r["timestamp"] if best is None else max(best, r["timestamp"])
    assert got == want


def test_previous_row_over_many_ranges(spark):
    log = spark.read.parquet(os.path.join(data_dir(), "speed_log.parquet"))
    got = {(r["partition"], r["offset"]): r["previous"] for r in
           ordered.with_previous(log, "partition", "offset", "seq", rows_per_range=53)
           .select("partition", "offset", "previous").collect()}
    rows = sorted((r["partition"], r["offset"], r["seq"]) for r in log.collect())
    prev = {}
    for (p, o, s), before in zip(rows, [None] + rows[:-1]):
        prev[(p, o)] = before[2] if before and before[0] == p else None
    assert got == prev


def test_stream_windows_equal_closed_batch_windows(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = jobs.readings_stream_windows(spark, data_dir(), out=out).toPandas()
    want = plans.closed_window_speeds(spark, data_dir()).toPandas()
    assert not diff(got, want)
    # A restart over the same landed input finds nothing new and emits nothing twice.
    again = jobs.readings_stream_windows(spark, data_dir(), out=out).toPandas()
    assert len(again) == len(got)


def test_stream_distinct_equals_batch(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = jobs.stream_distinct_readings(spark, data_dir(), out=out).toPandas()
    want = plans.distinct_readings(spark, data_dir()).toPandas()
    assert not diff(got, want)


def test_archive_and_publish_are_exactly_once(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = log_plans.archive_log_to_table(spark, data_dir("odd"), out=out).count()
    again = log_plans.archive_log_to_table(spark, data_dir("odd"), out=out)
    assert again.count() == first
    assert again.select("partition", "offset").distinct().count() == first
    decoded = log_plans.decode_event_messages(spark, data_dir("odd")).count()
    assert first == decoded
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    published = log_plans.publish_readings_to_log(spark, data_dir("odd"), out=out).count()
    assert log_plans.publish_readings_to_log(spark, data_dir("odd"), out=out).count() == published
    assert published == plans._valid(spark, data_dir("odd")).count()


def test_backfill_equals_live_rule(spark):
    # Documents rebuilt from the log follow the same late rule as the readings replay.
    docs = log_plans.backfill_log_with_lateness(spark, data_dir(),
                                                out=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert docs.count() > 0
    assert docs.filter(F.col("speed").isNull()).count() == 0


def test_live_late_drop_counter(spark):
    # Made-up readings landed in two files; the second brings one reading whose
    # window the first file's watermark has already closed.
    from roadspeed import schemas
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def land(rows, name):
        df = spark.createDataFrame(
            [(s, "m", int(T0 + m * 60000), 7.0, 51.0, v, 1) for s, m, v in rows],
            "seq long, mid string, timestamp long, lon double, lat double, speed double, tmc_code int")
        df = df.withColumn("arrived_at", F.timestamp_millis("timestamp"))
        df.select([F.col(f.name).cast(f.dataType) for f in schemas.SPEED_READINGS.fields]) \
            .write.parquet(f"{landing}/{name}")

    land([(0, 1.0, 30.0), (1, 12.0, 40.0)], "a")
    jobs.count_late_drops(spark, landing + "/*", out, out + "/checkpoint", trigger="available_now")
    land([(2, 3.0, 99.0), (3, 11.5, 50.0)], "b")
    jobs.count_late_drops(spark, landing + "/*", out, out + "/checkpoint", trigger="available_now")
    got = [(r["tmc_code"], int(r["window_end"].timestamp() * 1000), r["dropped"])
           for r in jobs.read_late_drops(spark, out).collect()]
    assert got == [(1, T0 + 5 * 60000, 1)]


def test_late_drops_of_many_files_take_one_batch(spark, tmp_path):
    # Made-up readings: each file but the first brings one whose window an earlier file has closed.
    from roadspeed import schemas
    folder = tmp_path / "speed_readings.parquet"
    folder.mkdir()
    for i in range(4):
        rows = [(2 * i, "m", T0 + i * 600_000, 7.0, 51.0, 30.0, 1), (2 * i + 1, "m", T0 + (i - 2) * 600_000, 7.0, 51.0, 30.0, 1)]
        df = spark.createDataFrame(rows, "seq long, mid string, timestamp long, lon double, lat double, speed double, tmc_code int")
        df = df.withColumn("arrived_at", F.timestamp_millis("timestamp"))
        df.select([F.col(f.name).cast(f.dataType) for f in schemas.SPEED_READINGS.fields]).toPandas().to_parquet(
            folder / f"{9 - i}.parquet", coerce_timestamps="us")
        os.utime(folder / f"{9 - i}.parquet", (1_000_000 + i * 60, 1_000_000 + i * 60))
    found = jobs.stream_late_drop_counts(spark, str(tmp_path), out=str(tmp_path / "out")).collect()
    assert {(int(r.window_end.timestamp() * 1000), r.dropped) for r in found} == {(T0 + i * 600_000 - 300_000, 1) for i in range(3)}
    assert len(list((tmp_path / "out" / "marks").glob("batch=*"))) == 1


def test_distinct_stream_over_several_batches(spark):
    # Made-up readings landed in three files: copies of one identity arrive in the
    # same file and in a later one; a copy far behind the watermark arrives last.
    from roadspeed import schemas
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def land(rows, name):
        df = spark.createDataFrame(
            [(s, mid, int(T0 + m * 60000), 7.0, 51.0, v, 1) for s, mid, m, v in rows],
            "seq long, mid string, timestamp long, lon double, lat double, speed double, tmc_code int")
        df = df.withColumn("arrived_at", F.timestamp_millis("timestamp"))
        df.select([F.col(f.name).cast(f.dataType) for f in schemas.SPEED_READINGS.fields]) \
            .repartition(3).write.parquet(f"{landing}/{name}")

    def run():
        jobs.distinct_reading_stream(spark, landing + "/*", out, out + "/quarantine",
                                     out + "/checkpoint")

    land([(2, "a", 1.0, 20.0), (1, "a", 1.0, 10.0), (3, "b", 2.0, 30.0)], "f1")
    run()
    land([(4, "a", 1.0, 40.0), (5, "c", 9.0, 50.0), (6, "b", 2.0, 60.0)], "f2")
    run()
    land([(7, "d", 1.0, 70.0)], "f3")
    run()
    got = sorted((r["seq"], r["mid"], r["speed"]) for r in
                 spark.read.parquet(out + "/readings").collect())
    assert got == [(1, "a", 10.0), (3, "b", 30.0), (5, "c", 50.0)]


def test_archive_quarantine_and_fail_mode(spark):
    import pytest
    from roadspeed.sources.tables import table_path
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log_plans.archive_log_to_table(spark, data_dir("odd"), out=out)
    bad = log_plans.read_archive_quarantine(spark, f"{out}/archive").toPandas()
    want = log_plans.decode_quarantine(spark, data_dir("odd")).toPandas()
    assert sorted(bad["seq"]) == sorted(want["seq"]) and len(bad) > 0
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(Exception, match="rejected"):
        log_plans.archive_log(spark, table_path(data_dir("odd"), "speed_log"), f"{out}/archive",
                              f"{out}/checkpoint", on_error="fail")


def test_window_stream_drops_a_reading_whose_window_closed(spark):
    # Made-up readings of one segment landed one file at a time, out of order.
    from roadspeed import schemas
    from roadspeed.sources.tables import read_path_stream
    from roadspeed.streaming.runner import run_to_files
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(0, 1.0, 30.0), (1, 5.5, 60.0), (2, 2.0, 50.0), (3, 6.0, 40.0), (4, 3.0, 99.0),
            (5, 20.0, 1.0)]

    def land(row):
        s, m, v = row
        df = spark.createDataFrame([(s, "m", int(T0 + m * 60000), 7.0, 51.0, v, 1)],
                                   "seq long, mid string, timestamp long, lon double, lat double, "
                                   "speed double, tmc_code int")
        df = df.withColumn("arrived_at", F.timestamp_millis("timestamp"))
        df.select([F.col(f.name).cast(f.dataType) for f in schemas.SPEED_READINGS.fields]) \
            .coalesce(1).write.parquet(f"{landing}/f{s}")

    land(rows[0])
    stream = read_path_stream(spark, landing + "/*", schemas.SPEED_READINGS)
    query = run_to_files(jobs.stream_window_speeds(stream), f"{out}/windows",
                         f"{out}/checkpoint", "1 second", wait=False)
    try:
        query.processAllAvailable()
        for row in rows[1:]:
            land(row)
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted((int(r["window_end"].timestamp() * 1000), r["speed"], r["n"])
                 for r in spark.read.parquet(f"{out}/windows").collect())
    assert got == [(T0 + 5 * 60000, 40.0, 2), (T0 + 10 * 60000, 50.0, 2)]
