"""Continuous operation of the monitor on a live feed.

``start_live_monitor`` runs the landing query, the three outputs and the messages that
operators follow, with a processing-time trigger (every 5 seconds by default); wait on
the queries with ``spark.streams.awaitAnyTermination()``.

The messages tell at every tick what is known then: the ``[STATS]`` line of everything
received so far and the ``[WEATHER]`` block of each window that has just ended. A
heartbeat drives them, so they go on while the feed is silent. ``monitor_result`` gives
the exact record instead, in which late lines count in the ticks of their arrival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.text import CONGESTION_THRESHOLD, truncating_div
from roadpulse.operators import feed as fd
from roadpulse.operators import monitor as mon
from roadpulse.streaming.closing import LATENESS
from roadpulse.streaming.feed import all_time_totals, weather_windows
from roadpulse.streaming.monitor import LANDED, MESSAGES, alert_messages, landed_stream, tick_windows
from roadpulse.streaming.runtime import StreamFolders, read_landed_feed, read_sink, starting_with_partitions, state_partitions

DEFAULT_TRIGGER = f"{fd.TICK_SECONDS} seconds"

# The sinks that hold messages as they were sent.
MESSAGE_SINKS = ("alerts", "stats_messages", "weather_messages")

# How long window messages wait for readings that are still being landed.
LANDING_TIME = "15 seconds"


def stamp_arrivals(stream: DataFrame, arrival: str = "arrival_ts") -> DataFrame:
    """Add the processing time as the arrival time when the stream has none.

    Feeds landed by gateways carry their arrival; a bare line source (such as a
    socket) is stamped when Spark reads it.
    """
    if arrival in stream.columns:
        return stream
    return stream.withColumn(arrival, F.current_timestamp())


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP server, stamped on arrival; not replayable after a failure.

    Kept for feeds that are only offered as a socket. The landing-folder source
    is the restartable default.
    """
    lines = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return stamp_arrivals(lines.select(F.col("value").alias("line")))


def with_heartbeat(observations: DataFrame) -> DataFrame:
    """``observations`` and one empty row a second, so that time passes in a silent feed too."""
    beats = observations.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
    values = {"arrival_ts": F.col("timestamp"), "tick": fd.tick_of(F.col("timestamp"))}
    empty = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LANDED]
    return observations.unionByName(beats.select(empty))


def stats_messages(observations: DataFrame) -> DataFrame:
    """The running average at every trigger, once there are readings."""
    totals = all_time_totals(observations).withColumn("avg_volume", truncating_div("volume_sum", "records"))
    now = fd.tick_of(F.current_timestamp())
    return totals.select(now.alias("tick"), F.lit("stats").alias("output"), mon.stats_message().alias("message"))


def weather_messages(observations: DataFrame, wait: str = LANDING_TIME) -> DataFrame:
    """The weather totals of each window, once, when it has ended ``wait`` ago."""
    # Heartbeats have no volume and so no total.
    totals = weather_windows(observations, wait).where("total_volume is not null")
    messages = mon.window_messages(totals, key="window")
    return messages.select((fd.tick_of(F.col("window.end")) - 1).alias("tick"), F.lit("weather").alias("output"), "message")


def start_live_monitor(
    spark: SparkSession,
    lines: DataFrame,
    folders: StreamFolders,
    trigger: str = DEFAULT_TRIGGER,
    threshold: int = CONGESTION_THRESHOLD,
    max_files: int | None = None,
    lateness: str = LATENESS,
) -> list[StreamingQuery]:
    """Start landing, the three outputs and their messages; returns the running queries.

    ``lines`` is a streaming DataFrame of feed lines with ``arrival_ts`` (or
    without, to be stamped on arrival), for example ``read_landed_feed``.
    """
    landed = lambda: landed_stream(spark, folders, max_files)
    outputs = {
        "landed": lambda: fd.with_tick(fd.decode_feed(stamp_arrivals(lines), keep=("arrival_ts",))).select(*LANDED.names),
        "alerts": lambda: alert_messages(landed(), threshold),
        "tick_totals": lambda: tick_windows(landed(), lateness),
        "weather_totals": lambda: weather_windows(landed(), lateness),
        "stats_messages": lambda: stats_messages(with_heartbeat(landed())),
        "weather_messages": lambda: weather_messages(with_heartbeat(landed())),
    }
    queries = []
    with starting_with_partitions(spark, state_partitions(spark)):
        # In this order: the landed table must be there before the others read it.
        for name, output in outputs.items():
            writer = output().writeStream.format("parquet").outputMode("append")
            writer = writer.option("checkpointLocation", folders.checkpoint(name)).trigger(processingTime=trigger)
            queries.append(writer.start(folders.sink(name)))
    return queries


def sent_messages(spark: SparkSession, folders: StreamFolders, since: dt.datetime | None = None) -> DataFrame:
    """``(sent_at, tick, output, message)`` of the messages written after ``since``."""
    sinks = [read_sink(spark, folders.sink(name), MESSAGES, "sent_at") for name in MESSAGE_SINKS]
    messages = sinks[0].unionByName(sinks[1]).unionByName(sinks[2])
    return messages if since is None else messages.where(F.col("sent_at") > F.lit(since))


def start_live_monitor_on_folder(
    spark: SparkSession, landing_dir: str, folders: StreamFolders, **options
) -> list[StreamingQuery]:
    """``start_live_monitor`` over a landing folder of feed_lines files."""
    return start_live_monitor(spark, read_landed_feed(spark, landing_dir), folders, **options)
