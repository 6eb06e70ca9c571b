"""Map areas over time, from a copy of the speed index that is laid out for such views.

The copy holds stored documents as typed rows, by window-end date and, within a date, in
the order of their geohash cells. Cells that begin alike lie close together, so a box is
a few runs of rows: readers skip the files and pages outside them by their statistics.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.functions import bbox, geohash
from roadspeed.functions.timefmt import MS_PER_HOUR, MS_PER_MINUTE, utc_date
from roadspeed.operators.documents import read_documents
from roadspeed.operators.segments import sized_broadcast
from roadspeed.schemas import TYPED_DOCUMENTS
from roadspeed.session import job_folder, prepare, written_once
from roadspeed.sources.tables import TABLE_SCHEMAS, read_output, read_path_stream, read_table, spread, table_path
from roadspeed.streaming.runner import AVAILABLE_NOW, producer_of, run_foreach_batch, write_once

# The cover of an area is computed in tasks; executors need not have this package.
for module in (bbox, geohash):
    cloudpickle.register_pickle_by_value(module)

NUMBER = r"([+-]?[0-9]+(?:\.[0-9]+)?)"
AREA_PATTERN = f"^{NUMBER},{NUMBER};{NUMBER},{NUMBER}(?![\\s\\S])"
#: Rows of a page, the least that a reader can skip.
PAGE_ROWS = 5_000


def copy_documents(spark: SparkSession, landing: str, copy: str, checkpoint: str, trigger: str = AVAILABLE_NOW,
                   wait: bool = True, page_rows: int = PAGE_ROWS):
    """Add newly stored documents to the typed copy; each is parsed once."""
    prepare(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = read_documents(spread(batch)).withColumn("cell", geohash.geohash("lat", "lon", 12))
        typed = written_once(docs.withColumn("date", utc_date(F.unix_millis("window_end"))).select(*TYPED_DOCUMENTS.names))
        ordered = typed.repartitionByRange("date", "cell").sortWithinPartitions("date", "cell")
        write_once(ordered, copy, producer_of(spark, checkpoint), batch_id, ("date",),
                   options={"parquet.page.row.count.limit": page_rows})

    return run_foreach_batch(read_path_stream(spark, landing, TABLE_SCHEMAS["speed_index"]), handle, checkpoint, trigger, wait=wait)


def documents_between(spark: SparkSession, copy: str, start: str, end: str, box: str | None = None, minutes: int = 5) -> DataFrame:
    """Documents whose window starts in [start, end), in ``box`` if one is given.

    Reads only the dates of that range and the parts of them that cells of the box fill.
    """
    shift = F.make_dt_interval(mins=F.lit(minutes))
    low, high = (F.to_timestamp(F.lit(t)) + shift for t in (start, end))
    docs = read_output(spark, copy, TYPED_DOCUMENTS).filter(
        (F.col("window_end") >= low) & (F.col("window_end") < high)
        & F.col("date").between(utc_date(F.unix_millis(low)), utc_date(F.unix_millis(high))))
    docs = docs.select(*TYPED_DOCUMENTS.names)
    if box is None:
        return docs
    area = bbox.Box.parse(box)
    near = reduce(or_, [F.col("cell").startswith(c) for c in geohash.covering_cells(area)])
    return docs.filter(near & area.contains("lat", "lon"))


def area_cells(areas: DataFrame) -> DataFrame:
    """The bounds of every ``area`` (two corners as text) and the cells that cover it, one a row.

    Texts that aren't two corners give no row.
    """
    @F.udf("array<string>")
    def cells(south, north, west, east):
        return geohash.covering_cells(bbox.Box(south, north, west, east))

    lat1, lon1, lat2, lon2 = (F.regexp_extract("area", AREA_PATTERN, k).cast("double") for k in (1, 2, 3, 4))
    return (areas.filter(F.col("area").rlike(AREA_PATTERN)).distinct()
            .select("area", F.least(lat1, lat2).alias("south"), F.greatest(lat1, lat2).alias("north"),
                    F.least(lon1, lon2).alias("west"), F.greatest(lon1, lon2).alias("east"))
            .withColumn("cover", F.explode(cells("south", "north", "west", "east"))))


def in_areas(docs: DataFrame, areas: DataFrame) -> DataFrame:
    """Every document beside each ``area`` that it lies in, edges included.

    They meet by the cells that cover an area, so documents are compared with areas nearby only.
    """
    known = written_once(area_cells(areas))
    lengths = [r.n for r in known.select(F.length("cover").alias("n")).distinct().collect()]  # 12 at most
    covers = F.explode(F.array(*[F.substring("cell", 1, n) for n in lengths]) if lengths else F.array().cast("array<string>"))
    return (docs.withColumn("cover", covers).join(sized_broadcast(known), "cover")
            .filter("lat between south and north and lon between west and east")
            .drop("cover", "south", "north", "west", "east"))


def area_speed_history(spark: SparkSession, root: str, start: str = "2026-03-09T00:00:00Z",
                       end: str = "2026-03-12T00:00:00Z", minutes: int = 5, out: str | None = None) -> DataFrame:
    """Hourly mean speed in every area that was ever requested, from the typed copy.

    The copy is brought up to date first.
    """
    folder = out or job_folder(spark, "typed_index", root)
    copy_documents(spark, table_path(root, "speed_index"), f"{folder}/copy", f"{folder}/checkpoint")
    areas = read_table(spark, root, "flow_snapshots").select(F.col("bbox").alias("area"))
    begin = F.unix_millis("window_end") - minutes * MS_PER_MINUTE
    return (in_areas(documents_between(spark, f"{folder}/copy", start, end, minutes=minutes), areas)
            .groupBy("area", F.timestamp_millis(begin - F.pmod(begin, F.lit(MS_PER_HOUR))).alias("hour"))
            .agg(F.avg("speed").alias("speed"), F.count("*").alias("docs"), F.count_distinct("tmc_code").alias("segments")))


AREA_SPEED_HISTORY_SQL = r"""
WITH docs AS (
  SELECT json_extract_string(source, '$.location') AS loc, json_extract_string(source, '$.timestamp') AS ts,
         CAST(json_extract_string(source, '$.speed') AS DOUBLE) AS speed,
         CAST(json_extract_string(source, '$.tmc_code') AS INTEGER) AS tmc_code
  FROM speed_index WHERE json_valid(source)),
placed AS (
  SELECT CAST(split_part(loc, ',', 1) AS DOUBLE) AS lat, CAST(split_part(loc, ',', 2) AS DOUBLE) AS lon, speed, tmc_code,
         strptime(ts, '%Y-%m-%dT%H:%M:%S%z') - INTERVAL 5 MINUTE AS start
  FROM docs WHERE loc IS NOT NULL AND ts IS NOT NULL),
corners AS (
  SELECT DISTINCT bbox AS area, CAST(regexp_split_to_array(bbox, '[,;]') AS DOUBLE[]) AS c FROM flow_snapshots)
SELECT area, date_trunc('hour', start) AS hour, avg(speed) AS speed, count(*) AS docs, count(DISTINCT tmc_code) AS segments
FROM placed JOIN corners ON lat BETWEEN least(c[1], c[3]) AND greatest(c[1], c[3]) AND lon BETWEEN least(c[2], c[4]) AND greatest(c[2], c[4])
WHERE start >= TIMESTAMPTZ '2026-03-09 00:00:00+00' AND start < TIMESTAMPTZ '2026-03-12 00:00:00+00'
GROUP BY 1, 2"""
