"""Covers of boxes, and views of a small area from the typed copy of the index."""

import random

from conftest import data_dir
from roadspeed.functions.bbox import Box
from roadspeed.functions.geohash import covering_cells
from roadspeed.plans import areas, index
from roadspeed.sources.tables import table_path
from test_geohash_time import reference_geohash


def test_cover_holds_every_point_of_a_box():
    rnd = random.Random(3)
    for turn in range(200):
        step = 0.5 if turn % 2 else 11.25  # the latter puts edges on those of cells
        lats, lons = (sorted(rnd.randrange(-8, 9) * step for _ in range(2)) for _ in range(2))
        box = Box(*lats, *lons)
        for most in (4, 64):
            cells = covering_cells(box, most)
            assert len(cells) <= max(most, 32) and len({c for c in cells if any(c != d and c.startswith(d) for d in cells)}) == 0
            points = [(a, o) for a in lats for o in lons] + [(rnd.uniform(*lats), rnd.uniform(*lons)) for _ in range(10)]
            for lat, lon in points:
                assert sum(reference_geohash(lat, lon, 12).startswith(c) for c in cells) == 1, (box, lat, lon)
    assert covering_cells(Box(48.0, 48.0, 11.0, 11.0)) == [reference_geohash(48.0, 11.0, 12)]


def scanned_rows(df):
    """Rows that the parquet scan of a collected frame let through."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = (plan.executedPlan() if hasattr(plan, "executedPlan") and "Adaptive" in plan.nodeName() else plan).collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_small_area_reads_a_small_part(spark, tmp_path):
    root, copy = data_dir(), str(tmp_path / "copy")
    for _ in range(2):  # the second run finds nothing new
        areas.copy_documents(spark, table_path(root, "speed_index"), copy, str(tmp_path / "checkpoint"), page_rows=20)
    stored = index.read_speed_index(spark, root)
    assert spark.read.parquet(copy).count() == stored.count()
    day, box = ("2026-03-09T00:00:00Z", "2026-03-10T00:00:00Z"), "51.00,6.90;50.97,6.95"
    found = areas.documents_between(spark, copy, *day, box)
    expected = stored.where("lat between 50.97 and 51.0 and lon between 6.9 and 6.95 and window_end >= timestamp'2026-03-09 00:05:00' "
                            "and window_end < timestamp'2026-03-10 00:05:00'")
    assert sorted(r.doc_id for r in found.collect()) == sorted(r.doc_id for r in expected.collect())
    assert found.count() > 0
    whole_day = areas.documents_between(spark, copy, *day)
    # Pages hold a hundred rows at least, which is much of a small day.
    assert scanned_rows(found) < scanned_rows(whole_day) / 2 < stored.count() / 10


def test_areas_that_overlap_or_are_no_areas(spark):
    docs = spark.createDataFrame([(1.0, 2.0, "", 1), (1.5, 2.5, "", 2), (5.0, 5.0, "", 3)], "lat double, lon double, cell string, id int")
    docs = docs.withColumn("cell", areas.geohash.geohash("lat", "lon", 12))
    texts = [("1,2;3,4",), ("3.0,4.0;1.5,2.5",), ("3.0,4.0;1.5,2.5",), ("",), (None,), ("1,2;3",), ("5,5;5,5\n",)]
    found = areas.in_areas(docs, spark.createDataFrame(texts, "area string"))
    assert sorted((r.area, r.id) for r in found.collect()) == [("1,2;3,4", 1), ("1,2;3,4", 2), ("3.0,4.0;1.5,2.5", 2)]
    assert areas.in_areas(docs, spark.createDataFrame([], "area string")).count() == 0
