"""Small hand-made examples: documents, boxes and grid cells."""

from pyspark.sql import functions as F

from roadspeed.functions.bbox import Box
from roadspeed.operators import documents, segments, windows

# Made-up segment positions and readings for these examples.
SEGMENTS = [("41201", 52.50110, 13.30220), ("41202", 52.52330, 13.31440),
            ("41203", 52.50250, 13.28870), ("41204", 52.48810, 13.29660),
            ("41205", 52.51370, 13.27330)]
EVENTS = [(0, "m-a", 1519891260000, 13.30220, 52.5011, 30.0, 41201),
          (1, "m-a", 1519891260000, 13.30220, 52.5011, 50.0, 41201),
          (2, "m-a", 1519891260000, 13.3144, 52.5233, 20.5, 41202),
          (3, "m-b", 1519891500000, 13.30220, 52.5011, 60.0, 41201)]


def test_documents_of_windows(spark):
    events = spark.createDataFrame(EVENTS, "seq long, mid string, timestamp long, lon double, "
                                           "lat double, speed double, tmc_code int")
    docs = documents.to_documents(windows.window_speeds(events, 5))
    got = sorted(tuple(r) for r in docs.select(*documents.DOCUMENT_COLUMNS).collect())
    assert got == sorted([
        (41201, "52.5011,13.3022", 40.0, "2018-03-01T08:05:00+0000"),
        (41202, "52.5233,13.3144", 20.5, "2018-03-01T08:05:00+0000"),
        (41201, "52.5011,13.3022", 60.0, "2018-03-01T08:10:00+0000")])
    ids = sorted(r["id"] for r in docs.collect())
    assert ids[0] == "41201-1519891500000"


def test_boxes(spark):
    seg = spark.createDataFrame(SEGMENTS, "pc string, lat double, lon double")
    assert segments.in_box(seg, "52.504000,13.291000;52.503000,13.299000").count() == 0
    inside = {r["pc"] for r in segments.in_box(seg, "52.508,13.280;52.495,13.310").collect()}
    assert inside == {"41201", "41203"}
    assert Box.parse("1,2;0,3") == Box.parse("0,3;1,2")
    assert segments.in_box(seg, None).count() == len(SEGMENTS)


def test_parent_cells(spark):
    seg = spark.createDataFrame(SEGMENTS, "pc string, lat double, lon double")
    cells = {r["pc"]: (r["cell"], r["cell4"]) for r in segments.segment_cells(seg, 7).collect()}
    assert cells["41201"][0] == "u336wtw"
    per = {r[0]: r[1] for r in segments.segment_cells(seg, 7).groupBy("cell4").agg(F.count("*")).collect()}
    assert per == {"u336": 5}


def test_window_length_must_be_whole_minutes(spark):
    import pytest
    events = spark.createDataFrame(EVENTS, "seq long, mid string, timestamp long, lon double, "
                                           "lat double, speed double, tmc_code int")
    for bad in (0, -5, 2.5):
        with pytest.raises(ValueError):
            windows.window_speeds(events, bad)
    ends = sorted({int(r["window_end"].timestamp()) for r in windows.window_speeds(events, 7).collect()})
    # With 7-minute windows 08:01Z falls in [07:56, 08:03) and 08:05Z in [08:03, 08:10).
    assert ends == [1519891380, 1519891800]
