"""Documents stored between two runs of a job on the index; rows are made up."""

import json

import pytest

from roadspeed import schemas
from roadspeed.plans import index

HOUR = "2026-03-02T%s:00+0000"


@pytest.fixture
def store(spark, tmp_path):
    """Adds documents, given as (segment, window end, speed), to the index of a data folder."""
    spark.createDataFrame([], schemas.SPEED_LOG).write.parquet(str(tmp_path / "speed_log.parquet"))

    def add(*docs, name="d"):
        rows = [(f"{name}{i}", None, json.dumps({"tmc_code": code, "location": "1.5,2.5", "speed": speed, "timestamp": HOUR % end}))
                for i, (code, end, speed) in enumerate(docs)]
        table = spark.createDataFrame(rows, schemas.SPEED_INDEX).selectExpr("doc_id", "timestamp'2026-03-03' as indexed_at", "source")
        table.coalesce(1).write.mode("append").parquet(str(tmp_path / "speed_index.parquet"))
    return add


def test_rollup_includes_newly_stored_documents(spark, tmp_path, store):
    def rolled(cutoff="2026-03-09T00:00:00Z"):
        found = index.rollup_speed_index(spark, str(tmp_path), cutoff, out=str(tmp_path / "out")).collect()
        return {(r.tmc_code, r.timestamp[11:16]): (r.speed, r.docs) for r in found}

    store((1, "08:05", 10.0), (1, "08:10", 20.0))
    assert rolled() == rolled() == {(1, "09:00"): (15.0, 2)}
    store((1, "08:15", 60.0), (2, "08:05", 5.0), name="later")
    assert rolled() == rolled() == {(1, "09:00"): (30.0, 3), (2, "09:00"): (5.0, 1)}
    assert rolled("2026-03-02T08:00:00Z") == {(1, "08:05"): (10.0, 1), (1, "08:10"): (20.0, 1), (1, "08:15"): (60.0, 1), (2, "08:05"): (5.0, 1)}


def test_merge_includes_newly_stored_documents(spark, tmp_path, store):
    def merged():
        found = index.index_upsert_by_window(spark, str(tmp_path), out=str(tmp_path / "out")).collect()
        return {(r.tmc_code, r.timestamp[11:16]): r.speed for r in found}

    store((1, "08:05", 10.0), (2, "08:05", 20.0))
    assert merged() == {(1, "08:05"): 10.0, (2, "08:05"): 20.0}
    store((3, "08:10", 30.0), name="later")
    assert merged() == {(1, "08:05"): 10.0, (2, "08:05"): 20.0, (3, "08:10"): 30.0}
    files = sorted(tmp_path.glob("out/**/*.parquet"))
    assert len(merged()) == 3 and sorted(tmp_path.glob("out/**/*.parquet")) == files
