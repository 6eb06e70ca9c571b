"""Arrival delays from daily summaries against exact ranks."""

import math

from pyspark.sql import functions as F

from conftest import data_dir
from roadspeed.operators import readings
from roadspeed.streaming import delays


def test_delays_of_seven_days(spark, tmp_path):
    root = data_dir()
    table = spark.read.parquet(f"{root}/speed_readings.parquet")
    middle = table.approxQuantile("seq", [0.5], 0)[0]
    for part in (f"seq < {middle}", f"seq >= {middle}"):  # the day in the middle comes in two parts
        table.where(part).coalesce(1).write.mode("append").parquet(str(tmp_path / "speed_readings.parquet"))
        found = delays.watermark_delay_by_period(spark, str(tmp_path), out=str(tmp_path / "out")).collect()
    exact = readings.valid_readings(table).select(F.to_date("arrived_at").alias("day"), readings.arrival_lag_seconds().alias("lag")).toPandas()
    assert {r.day for r in found} == set(exact.day)
    for r in found:
        lags = sorted(exact[[0 <= (r.day - d).days < 7 for d in exact.day]].lag)
        assert r.n == len(lags)
        assert lags[max(1, 988 * r.n // 1000) - 1] <= r.p99_s <= lags[min(r.n, math.ceil(992 * r.n / 1000) + 1) - 1]
