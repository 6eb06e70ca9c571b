"""The aggregate job on a log that it reads by position; messages are made up."""

import pytest
from pyspark.sql import functions as F

from roadspeed.operators import messages
from roadspeed.sources.eventlog import EventLog
from roadspeed.schemas import EVENT
from roadspeed.streaming import jobs

MINUTE = 60_000


@pytest.fixture
def append(spark, tmp_path):
    """Appends messages, given as (partition, offset, minute, speed), to a log in one file per partition."""
    def write(name, *rows):
        events = [("m", minute * MINUTE, 10.0 + offset, 20.0 + partition, float(speed), 7, partition, offset) for partition, offset, minute, speed in rows]
        df = spark.createDataFrame(events, EVENT.simpleString()[7:-1] + ", partition: int, offset: bigint")
        encoded = messages.encode_events(df, keep=("partition", "offset")).withColumn("log_time", F.timestamp_millis(F.lit(0)))
        encoded.withColumn("own", F.col("partition")).repartition("own").write.partitionBy("own").parquet(str(tmp_path / "log" / name))
    return write


def test_job_resumes_at_its_positions_with_open_windows(spark, tmp_path, append):
    spark.dataSource.register(EventLog)

    def run():
        jobs.aggregate_log(spark, None, str(tmp_path / "index"), str(tmp_path / "archive"), str(tmp_path / "checkpoint"),
                           trigger="available_now", log_format="event_log", log_options={"log": str(tmp_path / "log")})
        found = spark.read.schema("speed double, end_ms long, location string").parquet(str(tmp_path / "index")).collect()
        return sorted((r.end_ms // MINUTE, r.speed, r.location) for r in found)

    append("a", (0, 0, 1, 10), (0, 1, 7, 20), (1, 0, 2, 30))
    assert run() == [(5, 20.0, "20.0,10.0")]  # the other window is still open
    append("b", (1, 1, 8, 40), (0, 2, 3, 99), (0, 3, 12, 50))  # one comes too late
    expected = [(5, 20.0, "20.0,10.0"), (10, 30.0, "20.0,11.0")]
    assert run() == expected and run() == expected
    assert spark.read.parquet(str(tmp_path / "archive")).count() == 6
