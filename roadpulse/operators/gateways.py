"""What the landed feed tells about the gateways that send it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.feed import REJECTED, SKIPPED, VALID, validation_columns

# Arrivals of one gateway are put in order by the hour.
PART_MICROS = 3_600_000_000
MINUTE_MICROS = 60_000_000


def landing_minute(landing_file: Column) -> Column:
    """Minutes since 1970 of the ``yyyyMMdd'T'HHmm`` folder in a landed file's name, or null."""
    name = F.regexp_extract(landing_file, r"\A[^/]*/([0-9]{8}T([01][0-9]|2[0-3])[0-5][0-9])/", 1)
    part = lambda start, length: F.substring(name, start, length)
    day = F.unix_date(F.concat_ws("-", part(1, 4), part(5, 2), part(7, 2)).try_cast("date")).cast("bigint")
    return day * 1440 + part(10, 2).try_cast("int") * 60 + part(12, 2).try_cast("int")


def gateway_health(lines: DataFrame) -> DataFrame:
    """Lines, unusable lines, delays and the longest silence of every gateway.

    Each hour of a gateway is summed up on its own: counts, first and last arrival, and the
    longest gap between them. The gaps from one hour to the next are found between these
    few sums, so that a gateway that sends a large share of the feed is spread over tasks.
    """
    status, _, _ = validation_columns(F.col("line"))
    micros = F.unix_micros("arrival_ts")
    delay = landing_minute(F.col("landing_file")) - F.floor(micros / MINUTE_MICROS)
    rows = lines.select(
        "gateway",
        micros.alias("at"),
        F.floor(micros / PART_MICROS).alias("part"),
        status.alias("status"),
        F.greatest(F.coalesce(delay, F.lit(0)), F.lit(0)).alias("delay"),
    )
    gap = F.col("at") - F.lag("at").over(Window.partitionBy("gateway", "part").orderBy("at"))
    number = lambda condition: F.count(F.when(condition, True))
    parts = (
        rows.withColumn("gap", gap)
        .groupBy("gateway", "part")
        .agg(
            F.count("*").alias("lines"),
            *[number(F.col("status") == s).alias(s) for s in (VALID, SKIPPED, REJECTED)],
            number(F.col("delay") > 0).alias("late_lines"),
            F.max("delay").alias("delay"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.max("gap").alias("gap"),
        )
    )
    between = F.col("first") - F.lag("last").over(Window.partitionBy("gateway").orderBy("part"))
    counts = ["lines", VALID, SKIPPED, REJECTED, "late_lines"]
    return (
        parts.withColumn("between", between)
        .groupBy("gateway")
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            F.max("delay").alias("max_delay_minutes"),
            F.timestamp_micros(F.max("last")).alias("last_arrival_ts"),
            F.coalesce(F.greatest(F.max("gap"), F.max("between")), F.lit(0)).alias("longest_silence_us"),
        )
    )


def unique_readings(observations: DataFrame) -> DataFrame:
    """Each reading of a gateway once, with its first arrival and how often it came."""
    return observations.groupBy("gateway", "date_time", "weather_main", "traffic_volume").agg(
        F.min("arrival_ts").alias("first_arrival_ts"), F.count("*").alias("times_received")
    )
