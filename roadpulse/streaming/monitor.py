"""The live monitor as streaming jobs.

The arrival-stamped feed is decoded once into a landed table. Three independent
streaming outputs read that table, each with its own checkpoint and sink:

- alerts: every reading above the congestion threshold, as a boxed message;
- tick totals: sum and count per 5-second tick, from which the running average and
  its ``[STATS]`` line follow at every tick, silent ones included;
- weather totals: sum per 30-second window, sliding by 5 seconds, and weather
  condition, from which the ``[WEATHER]`` blocks follow.

Totals are written when their tick or window has ended and leave the state then. The
result is one table ``(tick, output, message)`` of everything so far; its latest
windows can still grow while lines land.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from roadpulse.functions.text import CONGESTION_THRESHOLD
from roadpulse.operators import monitor as mon
from roadpulse.operators.feed import TICK_SECONDS, tick_of
from roadpulse.streaming.closing import LATENESS, read_totals, run_closing, windowed
from roadpulse.streaming.feed import ALL_TIME_TOTALS, WEATHER_TOTALS, land_feed, weather_windows
from roadpulse.streaming.runtime import (
    StreamFolders,
    read_landed_feed,
    read_sink,
    read_table_stream,
    run_available,
)

LANDED = StructType(
    [
        StructField("arrival_ts", TimestampType()),
        StructField("tick", LongType()),
        StructField("date_time", StringType()),
        StructField("weather_main", StringType()),
        StructField("traffic_volume", IntegerType()),
    ]
)


# Rows of the alerts sink and of the monitor's result.
MESSAGES = StructType(
    [
        StructField("tick", LongType()),
        StructField("output", StringType()),
        StructField("message", StringType()),
    ]
)


def landed_stream(spark: SparkSession, folders: StreamFolders, max_files: int | None = None) -> DataFrame:
    """The landed table as a stream."""
    return read_table_stream(spark, folders.sink("landed"), LANDED, max_files)


def alert_messages(observations: DataFrame, threshold: int) -> DataFrame:
    """A message for every reading above ``threshold``."""
    alerts = observations.where(F.col("traffic_volume") > threshold)
    return alerts.select("tick", F.lit("alert").alias("output"), mon.alert_message().alias("message"))


def tick_windows(observations: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Volume and number of the observations of each tick."""
    totals = [F.sum("traffic_volume").alias("volume_sum"), F.count("traffic_volume").alias("records")]
    return windowed(observations, [], totals, f"{TICK_SECONDS} seconds", lateness=lateness)


def run_outputs(
    spark: SparkSession,
    folders: StreamFolders,
    threshold: int = CONGESTION_THRESHOLD,
    max_files: int | None = None,
    lateness: str = LATENESS,
) -> None:
    """Bring the three outputs up to date with the landed table, one checkpoint each."""
    alerts = alert_messages(landed_stream(spark, folders, max_files), threshold)
    run_available(alerts.writeStream.format("parquet").outputMode("append"), folders.checkpoint("alerts"), folders.sink("alerts"))
    run_closing(tick_windows(landed_stream(spark, folders, max_files), lateness), folders, "tick_totals")
    run_closing(weather_windows(landed_stream(spark, folders, max_files), lateness), folders, "weather_totals")


def monitor_result(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """``(tick, output, message)`` from what the three outputs have written and still hold."""
    # A window is reported at its last tick.
    tick = tick_of(F.col("window.end")) - 1
    alerts = read_sink(spark, folders.sink("alerts"), MESSAGES)
    totals = read_totals(spark, folders, "tick_totals", ALL_TIME_TOTALS).withColumn("tick", tick)
    stats = mon.running_average_from_totals(spark, totals).select(
        "tick", F.lit("stats").alias("output"), mon.stats_message().alias("message")
    )
    windows = read_totals(spark, folders, "weather_totals", WEATHER_TOTALS).withColumn("tick", tick)
    weather = mon.window_messages(windows, key="tick").select("tick", F.lit("weather").alias("output"), "message")
    return alerts.select("tick", "output", "message").unionByName(stats).unionByName(weather)


def live_monitor(
    spark: SparkSession,
    landing_dir: str,
    folders: StreamFolders,
    max_files: int | None = None,
    threshold: int = CONGESTION_THRESHOLD,
) -> DataFrame:
    """Land the feed once, run the three outputs and return their messages so far.

    Run again with the same folders, it continues with what has landed since.
    """
    land_feed(spark, read_landed_feed(spark, landing_dir, max_files), folders)
    run_outputs(spark, folders, threshold, max_files)
    return monitor_result(spark, folders)


def replay_stream(
    spark: SparkSession, feed_dir: str, replay_start: dt.datetime | None = None, max_files: int | None = None
) -> DataFrame:
    """A replayed feed folder (text lines ending in an arrival offset) as a stream.

    Each line's last field is its arrival in milliseconds after the start of
    the replay; ``replay_start`` (default the epoch) anchors it in time, so
    ticks count from 0 at the start.
    """
    start_ms = 0 if replay_start is None else int(replay_start.timestamp() * 1000)
    reader = spark.readStream.option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    text = reader.text(feed_dir)
    offset = F.substring_index(F.col("value"), ",", -1).cast("bigint")
    return text.select(
        F.timestamp_millis(offset + F.lit(start_ms)).alias("arrival_ts"),
        F.col("value").alias("line"),
    )


def run_replay(
    spark: SparkSession,
    feed_dir: str,
    folders: StreamFolders,
    threshold: int = CONGESTION_THRESHOLD,
    max_files: int | None = None,
) -> None:
    """Monitor what has been delivered to a replayed history feed since the last run."""
    land_feed(spark, replay_stream(spark, feed_dir, max_files=max_files), folders)
    run_outputs(spark, folders, threshold, max_files)
