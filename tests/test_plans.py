"""Physical plans: hash aggregates, broadcast lookups, pushed filters, Python only in the codec."""

import contextlib
import io

import pandas as pd

from pyspark.sql import functions as F

from compare import diff
from conftest import data_dir
from roadspeed.operators import windows
from roadspeed.plans import index, log, readings, snapshots


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_window_speeds_is_a_pushed_down_hash_aggregate(spark):
    text = plan(readings.segment_window_speeds(spark, data_dir()))
    assert "HashAggregate" in text and "SortAggregate" not in text
    assert "PushedFilters: [IsNotNull(mid), IsNotNull(timestamp)" in text
    assert "arrived_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_dedup_and_repeats_stay_hash_aggregates(spark):
    for df in (readings.distinct_readings(spark, data_dir()),
               readings.repeated_poll_readings(spark, data_dir()),
               readings.segment_location_changes(spark, data_dir())):
        text = plan(df)
        assert "SortAggregate" not in text and "ObjectHashAggregate" not in text


def test_segment_lookup_is_broadcast(spark):
    text = plan(snapshots.snapshot_events(spark, data_dir()))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_python_only_in_the_codec(spark):
    python_nodes = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
    for df in (readings.segment_window_speeds(spark, data_dir()),
               readings.drop_late_readings(spark, data_dir()),
               snapshots.parse_snapshots(spark, data_dir()),
               index.read_speed_index(spark, data_dir())):
        text = plan(df)
        assert not any(node in text for node in python_nodes + ("MapInArrow",))
    text = plan(log.decode_event_messages(spark, data_dir()))
    assert "MapInArrow" in text and not any(node in text for node in python_nodes)


def test_results_do_not_depend_on_partitioning(spark):
    valid = readings._valid(spark, data_dir())
    base = windows.window_speeds(valid, 5).toPandas()
    for parts in (1, 7, 31):
        again = windows.window_speeds(valid.repartition(parts), 5).toPandas()
        assert not diff(again, base)
    assert isinstance(base, pd.DataFrame)


def test_operators_do_not_depend_on_the_session_time_zone(spark):
    from roadspeed.functions.timefmt import utc_text
    valid = readings._valid(spark, data_dir("sf0.001"))

    def run():
        w = windows.window_speeds(valid, 5)
        daily = windows.daily_segment_summary(w).toPandas()
        tiles = windows.tile_window_series(w).toPandas()
        text = w.select(utc_text(F.unix_millis("window_end")).alias("t")).toPandas()
        return daily, tiles, text

    base = run()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert not diff(other[0], base[0])
    assert sorted(other[2]["t"]) == sorted(base[2]["t"])
    assert len(other[1]) == len(base[1])


def test_bodies_are_parsed_once_per_branch(spark):
    # Snapshot reports with two branches (rule check and events) parse twice at most;
    # stored documents are parsed once with each of their two schemas.
    assert plan(snapshots.parse_snapshots(spark, data_dir())).count("from_json(") == 1
    assert plan(snapshots.flatten_flow_items(spark, data_dir())).count("from_json(") == 1
    assert plan(snapshots.snapshot_events(spark, data_dir())).count("from_json(") <= 2
    assert plan(index.read_speed_index(spark, data_dir())).count("from_json(") == 2


def test_spread_only_widens_narrow_scans(spark):
    from roadspeed.sources.tables import spread
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(1000).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(1000).repartition(cores * 2)
    assert spread(wide) is wide
