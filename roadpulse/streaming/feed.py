"""Streaming jobs over the landed feed: copy, validate, decode, alert, average
and window, each restartable from its checkpoint.

Each ``*_stream`` function runs one job over everything landed so far and
returns the sink's content as a batch DataFrame. Called again with the same
folders it resumes from the checkpoint and processes only new files.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType

from roadpulse.functions.text import CONGESTION_THRESHOLD, truncating_div
from roadpulse.operators import feed as fd
from roadpulse.operators import monitor as mon
from roadpulse.streaming.closing import LATENESS, read_totals, run_closing, windowed
from roadpulse.streaming.runtime import (
    StreamFolders,
    read_landed_feed,
    read_sink,
    run_available,
)

FEED_KEEP = ("landing_file", "line_no", "gateway", "arrival_ts")

# All-time totals, as the running average keeps and writes them.
ALL_TIME_TOTALS = StructType([StructField("volume_sum", LongType()), StructField("records", LongType())])
WEATHER_TOTALS = StructType([StructField("weather_main", StringType()), StructField("total_volume", LongType())])


def feed_stream_read(spark: SparkSession, landing_dir: str, folders: StreamFolders, max_files: int | None = None) -> DataFrame:
    """Copy every landed row, unchanged, to a sink; the stream's raw view."""
    stream = read_landed_feed(spark, landing_dir, max_files)
    run_available(stream.writeStream.format("parquet").outputMode("append"), folders.checkpoint("lines"), folders.sink("lines"))
    return read_sink(spark, folders.sink("lines"), stream.schema)


def congestion_alerts_stream(
    spark: SparkSession,
    landing_dir: str,
    folders: StreamFolders,
    max_files: int | None = None,
    threshold: int = CONGESTION_THRESHOLD,
) -> DataFrame:
    """Append every decoded reading above the threshold to an alerts sink.

    Stateless: each alert is written in the micro-batch that reads its line and
    never revised; the checkpoint makes a restart neither lose nor repeat one.
    """
    stream = fd.congestion_alerts(fd.decode_feed(read_landed_feed(spark, landing_dir, max_files), keep=FEED_KEEP), threshold)
    run_available(stream.writeStream.format("parquet").outputMode("append"), folders.checkpoint("alerts"), folders.sink("alerts"))
    return read_sink(spark, folders.sink("alerts"), stream.schema)


def feed_quarantine_stream(
    spark: SparkSession, landing_dir: str, folders: StreamFolders, max_files: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Validate landed lines as they arrive; returns (clean, quarantine).

    One query writes both outputs, partitioned by status, so valid and rejected
    lines of a micro-batch are committed together under one checkpoint. Skipped
    lines (blank or comments) go nowhere.
    """
    checked = fd.validate_feed(read_landed_feed(spark, landing_dir, max_files)).where(
        F.col("status") != fd.SKIPPED
    )
    writer = checked.writeStream.format("parquet").outputMode("append").partitionBy("status")
    run_available(writer, folders.checkpoint("validation"), folders.sink("validation"))
    out = read_sink(spark, folders.sink("validation"), checked.schema)
    cols = ["landing_file", "line_no", "line", "status", "reason"]
    return (
        out.where(F.col("status") == fd.VALID).select(*cols),
        out.where(F.col("status") == fd.REJECTED).select(*cols),
    )


def land_feed(spark: SparkSession, stream: DataFrame, folders: StreamFolders) -> DataFrame:
    """Decode an arrival-stamped line stream once into the landed table.

    ``stream`` has ``arrival_ts`` and ``line``. The landed table holds
    ``(arrival_ts, tick, date_time, weather_main, traffic_volume)``; every
    decoded line lands exactly once across stops and restarts.
    """
    decoded = fd.with_tick(fd.decode_feed(stream, keep=("arrival_ts",))).select(
        "arrival_ts", "tick", "date_time", "weather_main", "traffic_volume"
    )
    run_available(decoded.writeStream.format("parquet").outputMode("append"), folders.checkpoint("landed"), folders.sink("landed"))
    return read_sink(spark, folders.sink("landed"), decoded.schema)


def feed_landing(spark: SparkSession, landing_dir: str, folders: StreamFolders, max_files: int | None = None) -> DataFrame:
    """Land the decoded, arrival-stamped feed as a table for the monitor outputs."""
    return land_feed(spark, read_landed_feed(spark, landing_dir, max_files), folders)


def _sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row with the volume and number of all observations of a partition."""
    volume = records = 0
    for rows in batches:
        volume += int(rows["traffic_volume"].sum())
        records += int(rows["traffic_volume"].count())
    yield pd.DataFrame({"volume_sum": [volume], "records": [records]})


def _add_to_totals(key: tuple, sums: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    volume, records = state.get if state.exists else (0, 0)
    for rows in sums:
        volume += int(rows["volume_sum"].sum())
        records += int(rows["records"].sum())
    state.update((volume, records))
    if records:
        yield pd.DataFrame({"volume_sum": [volume], "records": [records]})


def all_time_totals(observations: DataFrame) -> DataFrame:
    """``(volume_sum, records)`` of everything since the start, once per micro-batch.

    Every partition of a micro-batch is summed where it is read; the task that keeps the
    totals gets one row from each. Rows with a null volume only keep the output going.
    """
    sums = observations.select("traffic_volume").mapInPandas(_sums, ALL_TIME_TOTALS)
    return sums.withColumn("feed", F.lit("all")).groupBy("feed").applyInPandasWithState(
        _add_to_totals, ALL_TIME_TOTALS, ALL_TIME_TOTALS, "append", GroupStateTimeout.NoTimeout
    )


def run_running_average(
    spark: SparkSession, landing_dir: str, folders: StreamFolders, max_files: int | None = None
) -> DataFrame:
    """Add what has landed to the running average; returns its figures after every micro-batch."""
    totals = all_time_totals(fd.decode_feed(read_landed_feed(spark, landing_dir, max_files)))
    figures = totals.select(truncating_div("volume_sum", "records").alias("avg_volume"), "records")
    writer = figures.writeStream.format("parquet").outputMode("append")
    # There is one group, so one partition of state.
    run_available(writer, folders.checkpoint("running_average"), folders.sink("running_average"), spark, partitions=1)
    return read_sink(spark, folders.sink("running_average"), figures.schema)


def running_average_stream(
    spark: SparkSession, landing_dir: str, folders: StreamFolders, max_files: int | None = None
) -> DataFrame:
    """All-time running average of the feed, kept as checkpointed state.

    Every micro-batch appends the figures of everything read until then to a sink.
    Returns the latest ones. A stop at any point neither loses nor repeats a record.
    """
    figures = run_running_average(spark, landing_dir, folders, max_files)
    return figures.orderBy(F.desc("records")).limit(1)


def sliding_weather_totals_stream(
    spark: SparkSession,
    landing_dir: str,
    folders: StreamFolders,
    max_files: int | None = None,
    lateness: str = LATENESS,
) -> DataFrame:
    """Weather totals per 30-second window of arrivals, one row per window and condition.

    Each window goes to a sink once, ``lateness`` after its end. Lines that land late
    count in their own windows until then. The result has the open windows too.
    """
    observations = fd.decode_feed(read_landed_feed(spark, landing_dir, max_files), keep=("arrival_ts",))
    run_closing(weather_windows(observations, lateness), folders, "weather_totals")
    totals = read_totals(spark, folders, "weather_totals", WEATHER_TOTALS)
    return totals.select("window.start", "window.end", "weather_main", "total_volume").toDF(
        "window_start", "window_end", "weather_main", "total_volume"
    )


def weather_windows(observations: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Volume per 30-second window, sliding by a tick, and weather condition."""
    volume = F.sum("traffic_volume").alias("total_volume")
    length, slide = f"{mon.WINDOW_SECONDS} seconds", f"{fd.TICK_SECONDS} seconds"
    return windowed(observations, ["weather_main"], [volume], length, slide, lateness)
