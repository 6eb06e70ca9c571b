"""How late readings arrive, kept as one small summary per day.

Summaries of several days merge, so the delay of any period, from which a stream's
watermark is chosen, needs no reading to be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.functions.timefmt import utc_date
from roadspeed.operators import readings
from roadspeed.schemas import DELAY_SKETCHES
from roadspeed.session import job_folder, prepare
from roadspeed.sources.tables import TABLE_SCHEMAS, read_output, read_path_stream, table_path
from roadspeed.streaming.runner import AVAILABLE_NOW, BATCH_FILES, producer_of, run_foreach_batch, write_once

#: Size of a KLL sketch; ranks are off by 0.04% then, and by 0.2% practically never.
SKETCH_SIZE = 8_000


def summarize_delays(spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: str = "60 seconds",
                     wait: bool = True, max_files: int = BATCH_FILES):
    """Add a sketch of the arrival delays of each micro-batch, per UTC day of arrival, to ``out``."""
    prepare(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lag = readings.arrival_lag_seconds().cast("double")
        days = (readings.valid_readings(batch).groupBy(utc_date(F.unix_millis("arrived_at")).alias("day"))
                .agg(F.count("*").alias("n"), F.kll_sketch_agg_double(lag, F.lit(SKETCH_SIZE)).alias("sketch")))
        write_once(days, out, producer_of(spark, checkpoint), batch_id)

    stream = read_path_stream(spark, landing, TABLE_SCHEMAS["speed_readings"], max_files)
    return run_foreach_batch(stream, handle, checkpoint, trigger, wait=wait)


def delays_by_period(sketches: DataFrame, days: int = 7, rank: float = 0.99) -> DataFrame:
    """For each day with readings, the delay at ``rank`` over it and the days before, ``days`` in all."""
    period = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    merged = (sketches.select(period.alias("day"), "n", "sketch").groupBy("day")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")))
    return (merged.join(sketches.select("day").distinct(), "day", "left_semi")
            .select("day", "n", F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias("p99_s")))


def watermark_delay_by_period(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The 99th percentile of arrival delay over the last seven days, for each day."""
    folder = out or job_folder(spark, "watermark_delay_by_period", root)
    summarize_delays(spark, table_path(root, "speed_readings"), f"{folder}/days", f"{folder}/checkpoint", AVAILABLE_NOW)
    sketches = read_output(spark, f"{folder}/days", DELAY_SKETCHES)
    return delays_by_period(sketches.filter(F.col("producer") == producer_of(spark, f"{folder}/checkpoint")))
