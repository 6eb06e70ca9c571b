"""Late readings that land in several files correct what was published; readings come from the landed table."""

from compare import diff
from conftest import data_dir
from pyspark.sql import functions as F

from roadspeed.plans import readings
from roadspeed.streaming import corrections


def test_several_runs_give_the_mean_of_all_readings(spark, tmp_path):
    root = data_dir("sf0.001")
    table = spark.read.parquet(f"{root}/speed_readings.parquet")
    cuts = [0, *table.approxQuantile("seq", [0.3, 0.7], 0), table.agg(F.max("seq")).first()[0] + 1]
    for low, high in zip(cuts, cuts[1:]):
        table.where((F.col("seq") >= low) & (F.col("seq") < high)).coalesce(1).write.mode("append").parquet(str(tmp_path / "in" / "speed_readings.parquet"))
        found = corrections.correct_late_windows(spark, str(tmp_path / "in"), out=str(tmp_path / "out"))
    assert not diff(found.toPandas(), corrections.correct_late_windows(spark, root, out=str(tmp_path / "whole")).toPandas())
    assert found.count() > 0
    stored = {r.id: r.speed for r in spark.read.parquet(str(tmp_path / "out" / "index")).collect()}
    everything = readings.segment_window_speeds(spark, root).collect()
    assert len(stored) == len(everything)
    for r in everything:
        assert abs(stored[f"{r.tmc_code}-{int(r.window_end.timestamp() * 1000)}"] - r.speed) < 1e-9
