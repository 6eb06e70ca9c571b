"""The archive's ledger of log positions, on made-up messages."""

import itertools

from pyspark.sql import functions as F

from roadspeed.operators import positions
from roadspeed.plans import log
from roadspeed.schemas import SPEED_LOG

MESSAGES = [(0, o) for o in (*range(0, 40), *range(45, 60), 60, 60, 200)] + [(1, o) for o in range(5, 30)] + [(2, 7)]
BAD = {(0, 3), (0, 4), (0, 59), (1, 29), (2, 7)}


def runs_of(messages):
    """Runs by going through every offset."""
    for partition in {p for p, _ in messages}:
        own = [o for p, o in messages if p == partition]
        states = [(o, "missing" if o not in own else "quarantined" if (partition, o) in BAD else "archived")
                  for o in range(min(own), max(own) + 1)]
        for state, run in itertools.groupby(states, lambda s: s[1]):
            offsets = [o for o, _ in run]
            yield partition, offsets[0], offsets[-1], state, sum(o in offsets for o in own)


def test_runs_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(positions, "BLOCK_OFFSETS", 7)
    rows = spark.createDataFrame([(p, o, (p, o) not in BAD) for p, o in MESSAGES], "partition int, offset long, decodes boolean")
    parts = positions.offset_runs(rows.where("offset % 2 = 0")).unionByName(positions.offset_runs(rows.where("offset % 2 = 1")))
    for found in (positions.offset_runs(rows), positions.joined_runs(parts)):
        assert sorted(map(tuple, positions.with_missing(found).collect())) == sorted(runs_of(MESSAGES))


def test_restarted_archive_reads_no_archived_event(spark, tmp_path):
    good = log.messages.encode_events(spark.createDataFrame(
        [(1, "m", 1772409600000, 1.0, 2.0, 3.0, 4)], "seq long, mid string, timestamp long, lon double, lat double, speed double, tmc_code int"))
    value = bytes(good.first().value)
    rows = [(i, p, o, None, b"\x02" if (p, o) in BAD else value) for i, (p, o) in enumerate(MESSAGES)]
    table, archive = spark.createDataFrame(rows, SPEED_LOG), str(tmp_path / "archive")
    for run, part in enumerate((table.where("offset % 3 = 0"), table.where("offset % 3 != 0"), table)):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        # A checkpoint of its own: only the ledger knows what is done.
        log.archive_log(spark, str(tmp_path / "log"), archive, str(tmp_path / f"checkpoint-{run}"))
    assert sorted(map(tuple, positions.with_missing(log.read_ledger(spark, archive)).collect())) == sorted(runs_of(MESSAGES))
    assert log.read_archive(spark, archive).count() + log.read_archive_quarantine(spark, archive).count() == len(MESSAGES)
    before = log.read_archive(spark, archive).inputFiles()
    again = log._unarchived(table, archive)
    assert again.count() == 0 and not set(before) & set(again.inputFiles())
    assert log.read_archive(spark, archive).where(F.col("partition") == 2).count() == 0
