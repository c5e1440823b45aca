"""The live feed beside what is usual for the same weather and hours.

The usual volumes come from the history and are stored as two small tables. The stream
joins each reading with the table of hours while it is counted, and each window's total
with the table of weather conditions when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from roadpulse.functions.text import hour_of, truncating_div
from roadpulse.operators import feed as fd
from roadpulse.operators import history as hist
from roadpulse.operators.monitor import WINDOW_SECONDS
from roadpulse.operators.profiles import truncated_average
from roadpulse.streaming.closing import LATENESS, read_totals, run_closing, windowed
from roadpulse.streaming.runtime import StreamFolders, read_landed_feed

TOTALS = ("records", "total_volume", "hour_sum", "hour_records")
BASELINE_TOTALS = StructType([StructField("weather_main", StringType()), *[StructField(name, LongType()) for name in TOTALS]])


def store_baselines(lines: DataFrame, path: str) -> None:
    """Store the average volume per hour and per weather condition of the history under ``path``."""
    truncated_average(hist.hour_volume_pairs(lines), "hour").write.parquet(f"{path}/hourly")
    truncated_average(hist.weather_volume_pairs(lines), "weather_main").write.parquet(f"{path}/weather")


def baseline_monitor(
    spark: SparkSession,
    landing_dir: str,
    baselines: str,
    folders: StreamFolders,
    max_files: int | None = None,
    lateness: str = LATENESS,
) -> DataFrame:
    """30-second weather totals of the feed beside the stored averages under ``baselines``.

    ``weather_baseline`` is the average of the condition, ``hour_baseline`` the mean of the
    averages of the readings' hours; null where the history has none. Run again with the
    same folders, it continues with what has landed since.
    """
    hourly = spark.read.parquet(f"{baselines}/hourly").withColumnRenamed("avg_volume", "usual")
    weather = spark.read.parquet(f"{baselines}/weather").withColumnRenamed("avg_volume", "weather_baseline")
    decoded = fd.decode_feed(read_landed_feed(spark, landing_dir, max_files), keep=("arrival_ts",))
    compared = decoded.withColumn("hour", hour_of("date_time")).join(hourly, "hour", "left")
    totals = [F.count("traffic_volume"), F.sum("traffic_volume"), F.sum("usual"), F.count("usual")]
    named = [total.alias(name) for total, name in zip(totals, TOTALS, strict=True)]
    windows = windowed(compared, ["weather_main"], named, f"{WINDOW_SECONDS} seconds", f"{fd.TICK_SECONDS} seconds", lateness)
    run_closing(windows, folders, "baseline_totals")
    found = read_totals(spark, folders, "baseline_totals", BASELINE_TOTALS).join(weather, "weather_main", "left")
    return found.select(
        F.col("window.end").alias("window_end"),
        "weather_main",
        "records",
        "total_volume",
        truncating_div("total_volume", "records").alias("avg_volume"),
        "weather_baseline",
        F.when(F.col("hour_records") > 0, truncating_div("hour_sum", "hour_records")).alias("hour_baseline"),
    )
