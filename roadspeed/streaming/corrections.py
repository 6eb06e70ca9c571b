"""Published window speeds, corrected by the readings that come too late for them.

A window is published as the mean of the readings in time. Its sum and count are stored
with it, so a late reading changes the mean without any earlier reading being read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.functions.timefmt import utc_date
from roadspeed.operators import documents, lateness, readings
from roadspeed.operators.segments import sized_broadcast
from roadspeed.plans.log import write_documents
from roadspeed.schemas import WINDOW_SUMS
from roadspeed.session import job_folder, prepare, written_once
from roadspeed.sources.tables import TABLE_SCHEMAS, read_output, read_path_stream, table_path
from roadspeed.streaming.runner import AVAILABLE_NOW, BATCH_FILES, producer_of, run_foreach_batch, write_once

KEY = ("tmc_code", "end_ms")


def window_sums(marked: DataFrame) -> DataFrame:
    """Sums and counts per segment and window, apart for readings in time and late ones."""
    late = F.col("late")
    return (marked.groupBy("tmc_code", F.col("window_end_ms").alias("end_ms"))
            .agg(F.sum(F.when(~late, F.col("speed"))).alias("kept_sum"), F.count_if(~late).alias("kept"),
                 F.sum(F.when(late, F.col("speed"))).alias("late_sum"), F.count_if(late).alias("late"),
                 F.min("seq").alias("seq"), F.min_by("lat", "seq").alias("lat"), F.min_by("lon", "seq").alias("lon"),
                 F.max("timestamp").alias("newest")))


def merged_sums(sums: DataFrame) -> DataFrame:
    """The sums of several micro-batches as one row per segment and window."""
    return (sums.groupBy(*KEY)
            .agg(*(F.sum(c).alias(c) for c in ("kept_sum", "kept", "late_sum", "late")),
                 F.min_by("lat", "seq").alias("lat"), F.min_by("lon", "seq").alias("lon")))


def corrected(sums: DataFrame) -> DataFrame:
    """Window speeds over all readings, beside those of the readings in time."""
    n, total = F.col("kept") + F.col("late"), F.coalesce("kept_sum", F.lit(0.0)) + F.coalesce("late_sum", F.lit(0.0))
    return merged_sums(sums).select(
        "tmc_code", F.timestamp_millis("end_ms").alias("window_end"),
        F.when(F.col("kept") > 0, F.col("kept_sum") / F.col("kept")).alias("published_speed"), F.col("kept").alias("published_n"),
        (total / n).alias("speed"), n.alias("n"), "lat", "lon", "late")


def publish_and_correct(spark: SparkSession, landing: str, out: str, checkpoint: str, minutes: int = 5,
                        delay_ms: int = 60_000, trigger: str = "60 seconds", wait: bool = True, max_files: int = BATCH_FILES):
    """Keep the speed documents in ``out/index`` equal to the mean of all readings so far.

    Readings are late under the live job's rule, in order of ``seq``; files must land in
    that order. A micro-batch stores its own sums in ``out/sums`` and replaces the documents
    of the windows it touches, from the sums stored for them. A job that starts with
    another checkpoint begins anew and ends with the same documents.
    """
    prepare(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        producer = producer_of(spark, checkpoint)
        earlier = read_output(spark, f"{out}/sums", WINDOW_SUMS).filter((F.col("producer") == producer) & (F.col("batch") < batch_id))
        newest = earlier.filter(F.col("batch") == batch_id - 1).agg(F.max("newest")).first()[0] if batch_id else None
        if newest is None and batch_id:  # the batch before had no valid reading
            newest = earlier.agg(F.max("newest")).first()[0]
        marked = lateness.mark_late(readings.valid_readings(batch), minutes, delay_ms, before=newest)
        sums = written_once(window_sums(marked).withColumn("day", utc_date("end_ms")))
        write_once(sums, f"{out}/sums", producer, batch_id, ("day",))
        touched = sized_broadcast(sums.select(*KEY, "day"))
        stored = earlier.join(F.broadcast(sums.select("day").distinct()), "day", "left_semi")
        known = stored.join(touched, [*KEY, "day"], "left_semi").select(sums.columns).unionByName(sums)
        write_documents(documents.to_documents(corrected(known)), f"{out}/index")

    stream = read_path_stream(spark, landing, TABLE_SCHEMAS["speed_readings"], max_files)
    return run_foreach_batch(stream, handle, checkpoint, trigger, wait=wait)


def correct_late_windows(spark: SparkSession, root: str, minutes: int = 5, out: str | None = None) -> DataFrame:
    """Windows with late readings: the speed as published and as corrected."""
    folder = out or job_folder(spark, "correct_late_windows", root, str(minutes))
    checkpoint = f"{folder}/checkpoint"
    publish_and_correct(spark, table_path(root, "speed_readings"), folder, checkpoint, minutes, trigger=AVAILABLE_NOW)
    sums = read_output(spark, f"{folder}/sums", WINDOW_SUMS).filter(F.col("producer") == producer_of(spark, checkpoint))
    return corrected(sums).filter("late > 0")


CORRECT_LATE_WINDOWS_SQL = """
WITH valid AS (
  SELECT *, max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest,
         (timestamp // 300000 + 1) * 300000 AS end_ms
  FROM speed_readings WHERE mid IS NOT NULL AND timestamp IS NOT NULL AND lon IS NOT NULL
    AND lat IS NOT NULL AND speed IS NOT NULL AND tmc_code IS NOT NULL),
marked AS (SELECT *, coalesce(end_ms - 1 <= newest - 60000, false) AS late FROM valid)
SELECT tmc_code, make_timestamptz(end_ms * 1000) AS window_end,
       avg(speed) FILTER (NOT late) AS published_speed, count(*) FILTER (NOT late) AS published_n,
       avg(speed) AS speed, count(*) AS n, arg_min(lat, seq) AS lat, arg_min(lon, seq) AS lon, count(*) FILTER (late) AS late
FROM marked GROUP BY tmc_code, end_ms HAVING count(*) FILTER (late) > 0"""
