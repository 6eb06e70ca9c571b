"""Damaged and repeated input that must neither stop a job nor lose rows (all made up)."""

import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from roadspeed.operators import documents, snapshots
from roadspeed.plans.log import write_documents


@pytest.mark.parametrize("tail,speed,reason", [
    ("", "30.5", None), (" ", '"30.5"', None), ('{"RWS":[]}', "1", "parse"), (" x", "1", "parse"), ("]", "1", "parse"),
    (',"c":1', "1", "parse"), ("", '"NaN"', "reading"), ("", '"Infinity"', "reading"), ("", '"30d"', "reading")])
def test_snapshot_rules(spark, tail, speed, reason):
    body = ('{"RWS":[{"RW":[{"mid":"m","PBT":"2026-03-02T00:00:00Z","FIS":[{"FI":[{"TMC":{"PC":1},"CF":[{"SP":%s}]}]}]}]}]}'
            % speed) + tail
    rows = spark.createDataFrame([(1, None, "f", 200, body)],
                                 "snapshot_id long, fetched_at timestamp, source_file string, http_status int, body string")
    known = spark.createDataFrame([("1",)], "pc string")
    assert snapshots.check_snapshots(snapshots.parse_bodies(rows), known).first().reason == reason


def test_stored_documents_are_one_object(spark):
    good = json.dumps({"tmc_code": 1, "location": "1.0,2.0", "speed": 3.5, "timestamp": "2026-03-02T00:05:00+0000"})
    sources = [good, good + " x", good + good, good.replace("3.5", '"NaN"'), good.replace('"', "'")]
    index = spark.createDataFrame([(str(i), s) for i, s in enumerate(sources)], "doc_id string, source string")
    found = documents.read_documents(index.withColumn("indexed_at", F.current_timestamp()))
    assert [r.doc_id for r in found.collect()] == ["0"]


def test_parts_of_a_day_add_up(spark, tmp_path):
    def docs(*rows):
        return spark.createDataFrame([(c, "1.0,2.0", s, "t", f"{c}-300000", 300000) for c, s in rows],
                                     "tmc_code int, location string, speed double, timestamp string, id string, end_ms long")

    path = str(tmp_path / "documents")
    for part in (docs((1, 10.0), (2, 20.0)), docs((3, 30.0), (2, 25.0))):
        write_documents(part, path)
    found = {r.tmc_code: r.speed for r in spark.read.parquet(path).collect()}
    assert found == {1: 10.0, 2: 25.0, 3: 30.0}
