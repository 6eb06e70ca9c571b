"""The command line runs each job once with the available-now trigger."""

import tempfile

from conftest import data_dir
from roadspeed.cli import main
from roadspeed.plans import log as log_plans
from roadspeed.plans import snapshots as snapshot_plans
from roadspeed.sources.tables import table_path


def test_jobs_from_the_command_line(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    main(["ingest", "--landing", table_path(root, "flow_snapshots"),
          "--locations", table_path(root, "tmc_locations"), "--log", f"{out}/ingested",
          "--quarantine", f"{out}/rejected", "--checkpoint", f"{out}/cp-ingest",
          "--trigger", "available_now"])
    assert spark.read.parquet(f"{out}/ingested").count() == \
        snapshot_plans.snapshot_events(spark, root).count()
    main(["aggregate", "--log", table_path(root, "speed_log"), "--documents", f"{out}/docs",
          "--archive", f"{out}/agg-archive", "--checkpoint", f"{out}/cp-agg", "--window", "5",
          "--trigger", "available_now"])
    assert spark.read.parquet(f"{out}/docs").count() > 0
    main(["archive", "--log", table_path(root, "speed_log"), "--archive", f"{out}/archive",
          "--checkpoint", f"{out}/cp-archive", "--trigger", "available_now"])
    assert log_plans.read_archive(spark, f"{out}/archive").count() == \
        log_plans.decode_event_messages(spark, root).count()
    main(["publish", "--readings", table_path(root, "speed_readings"), "--log", f"{out}/published",
          "--quarantine", f"{out}/invalid", "--checkpoint", f"{out}/cp-publish",
          "--trigger", "available_now"])
    assert spark.read.parquet(f"{out}/published").count() == \
        log_plans.encode_event_messages(spark, root).count()


def test_backfill_from_the_command_line(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    main(["backfill", "--log", table_path(root, "speed_log"), "--out", out])
    got = spark.read.parquet(f"{out}/documents").count()
    assert got == log_plans.backfill_log_with_lateness(
        spark, root, out=tempfile.mkdtemp(prefix="run-", dir="/tmp")).count()
