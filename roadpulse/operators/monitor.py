"""Monitor outputs over arrival-stamped observations, and their messages.

Observations carry a ``tick``: the 5-second batch of their arrival. From them
the monitor derives

- congestion alerts (one boxed message per reading above the threshold),
- the running average of everything received so far, at every tick from the
  first to the last one with data, silent ticks included,
- the total volume per weather condition over the last six ticks (a 30-second
  window sliding by 5 seconds).

These are the batch forms; ``roadpulse.streaming`` keeps the same figures as
streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.text import truncating_div
from roadpulse.operators.feed import TICK_SECONDS
from roadpulse.sources.workspace import checkpoint_root

# The sliding window covers this many ticks: 30 seconds sliding by 5.
WINDOW_TICKS = 6
WINDOW_SECONDS = WINDOW_TICKS * TICK_SECONDS

# Ticks per block of the two-level running sum; blocks are summed on one
# partition, so their number is kept below MAX_BLOCKS by widening them.
MIN_BLOCK_TICKS = 4096
MAX_BLOCKS = 100_000

# Fixed text of the monitor's messages: the alert box's border and title, the
# heading of a window block, and the stats line (average, then record count).
ALERT_BORDER = "+" + "-" * 38 + "+"
ALERT_TITLE = "|       ** CONGESTION ALERT **         |"
WEATHER_HEADING = "[WEATHER] Traffic by condition (last 30 s):"
STATS_FORMAT = "[STATS] Running Average Traffic : %d vehicles/hour  (total processed: %d records)"
# Value lines of the alert box: values padded on the right to 26 characters.
ALERT_LINE_FORMATS = ("|  Time    : %-26s|", "|  Weather : %-26s|", "|  Volume  : %-26d|")
# One line of a window block: condition padded to 20 characters, then its total.
WINDOW_LINE_FORMAT = "  %-20s -> %d vehicles"


# --- running average -------------------------------------------------------


def tick_totals(observations: DataFrame) -> DataFrame:
    """``(tick, volume_sum, records)`` per tick that holds observations."""
    return observations.groupBy("tick").agg(
        F.sum("traffic_volume").cast("bigint").alias("volume_sum"),
        F.count("traffic_volume").alias("records"),
    )


def running_average_from_totals(spark: SparkSession, totals: DataFrame) -> DataFrame:
    """``(tick, avg_volume, records)`` at every tick from the first to the last total.

    ``totals`` holds ``(tick, volume_sum, records)`` for ticks with data. Silent
    ticks in between repeat the previous figures. The running sums are computed
    in two levels so that no single task sees every tick: each block of ticks
    sums locally, block totals (one row per block, a bounded number) are summed
    on one partition and broadcast back as offsets.
    """
    # One row per tick with data: small, and read twice below (bounds, then
    # figures), so it is computed once and checkpointed.
    checkpoint_root(spark)
    totals = totals.where(F.col("records") > 0).checkpoint(eager=True)
    bounds = totals.agg(F.min("tick").alias("lo"), F.max("tick").alias("hi")).first()
    schema = "tick bigint, avg_volume bigint, records bigint"
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    n_ticks = hi - lo + 1
    block = max(MIN_BLOCK_TICKS, -(-n_ticks // MAX_BLOCKS))
    ticks = spark.range(lo, hi + 1).select(F.col("id").alias("tick"))
    filled = (
        ticks.join(totals, "tick", "left")
        .select(
            "tick",
            F.floor((F.col("tick") - F.lit(lo)) / F.lit(block)).cast("bigint").alias("_block"),
            F.coalesce("volume_sum", F.lit(0)).cast("bigint").alias("_s"),
            F.coalesce("records", F.lit(0)).cast("bigint").alias("_n"),
        )
    )
    upto = Window.partitionBy("_block").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    local = filled.select(
        "tick",
        "_block",
        F.sum("_s").over(upto).alias("_ls"),
        F.sum("_n").over(upto).alias("_ln"),
    )
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        filled.groupBy("_block")
        .agg(F.sum("_s").alias("_bs"), F.sum("_n").alias("_bn"))
        .select(
            "_block",
            F.coalesce(F.sum("_bs").over(earlier), F.lit(0)).alias("_os"),
            F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_on"),
        )
    )
    # At most MAX_BLOCKS rows by construction of the block width.
    running = local.join(F.broadcast(offsets), "_block").select(
        "tick",
        (F.col("_ls") + F.col("_os")).alias("_sum"),
        (F.col("_ln") + F.col("_on")).alias("records"),
    )
    return running.select(
        "tick", truncating_div("_sum", "records").alias("avg_volume"), "records"
    )


def running_average(spark: SparkSession, observations: DataFrame) -> DataFrame:
    """Running average of all observations up to each tick, silent ticks included."""
    return running_average_from_totals(spark, tick_totals(observations))


# --- sliding weather totals ------------------------------------------------


def window_bounds(tick_col: str = "tick") -> list:
    """``window_start`` and ``window_end`` of the window reported at a tick."""
    end = F.timestamp_seconds((F.col(tick_col) + 1) * TICK_SECONDS)
    start = F.timestamp_seconds((F.col(tick_col) + 1 - WINDOW_TICKS) * TICK_SECONDS)
    return [start.alias("window_start"), end.alias("window_end")]


def weather_tick_totals(observations: DataFrame) -> DataFrame:
    """``(tick, weather_main, volume_sum)`` per tick and condition with observations."""
    return observations.groupBy("tick", "weather_main").agg(F.sum("traffic_volume").cast("bigint").alias("volume_sum"))


def sliding_totals_from_ticks(totals: DataFrame) -> DataFrame:
    """``(tick, weather_main, total_volume)`` over ticks ``t-5 .. t``, from per-tick totals."""
    spread = totals.select(
        F.explode(F.sequence(F.col("tick"), F.col("tick") + (WINDOW_TICKS - 1))).alias("tick"),
        "weather_main",
        "volume_sum",
    )
    return spread.groupBy("tick", "weather_main").agg(F.sum("volume_sum").cast("bigint").alias("total_volume"))


def sliding_weather_totals(observations: DataFrame) -> DataFrame:
    """``(tick, weather_main, total_volume)`` over ticks ``t-5 .. t``.

    Observations are first summed per tick and condition. Only those small totals are
    spread over the six windows that each belongs to.
    """
    return sliding_totals_from_ticks(weather_tick_totals(observations))


def with_window_bounds(totals: DataFrame) -> DataFrame:
    """Add the window's start and end timestamps to per-tick totals."""
    return totals.select(*window_bounds(), "weather_main", "total_volume")


# --- messages --------------------------------------------------------------


def alert_message(date_time: str = "date_time", weather: str = "weather_main", volume: str = "traffic_volume"):
    """The boxed congestion alert text: eight lines, values padded to 26."""
    return F.concat_ws(
        "\n",
        F.lit(""),
        F.lit(ALERT_BORDER),
        F.lit(ALERT_TITLE),
        F.lit(ALERT_BORDER),
        F.format_string(ALERT_LINE_FORMATS[0], F.col(date_time)),
        F.format_string(ALERT_LINE_FORMATS[1], F.col(weather)),
        F.format_string(ALERT_LINE_FORMATS[2], F.col(volume)),
        F.lit(ALERT_BORDER),
    )


def stats_message(avg: str = "avg_volume", records: str = "records"):
    """The ``[STATS]`` line for a running average."""
    return F.format_string(STATS_FORMAT, F.col(avg), F.col(records))


def window_messages(totals: DataFrame, key: str = "window_end") -> DataFrame:
    """``(key, message)``: one ``[WEATHER]`` block per window with totals.

    The block lists the window's conditions in byte order of their name. A
    window holds one row per weather condition seen in 30 seconds of arrivals,
    so gathering it into one message is bounded.
    """
    line = F.format_string(WINDOW_LINE_FORMAT, F.col("weather_main"), F.col("total_volume"))
    lines = F.array_sort(F.collect_list(F.struct(F.col("weather_main"), line.alias("text"))))
    return totals.groupBy(key).agg(
        F.concat_ws(
            "\n", F.lit(WEATHER_HEADING), F.transform(lines, lambda x: x["text"])
        ).alias("message")
    )


def monitor_messages(
    spark: SparkSession, observations: DataFrame, threshold: int, landing: str | None = None
) -> DataFrame:
    """``(tick, output, message)``: alerts, stats lines and weather blocks.

    ``observations`` are decoded, arrival-ticked rows; all three outputs read
    the same rows. With ``landing``, the observations are first written there
    once as a compact Parquet table, so the raw feed is read and decoded once
    rather than once per output.
    """
    if landing is not None:
        observations.select("arrival_ts", "tick", "date_time", "weather_main", "traffic_volume").write.parquet(landing)
        observations = spark.read.parquet(landing)
    alerts = observations.where(F.col("traffic_volume") > threshold).select(
        "tick", F.lit("alert").alias("output"), alert_message().alias("message")
    )
    stats = running_average(spark, observations).select(
        "tick", F.lit("stats").alias("output"), stats_message().alias("message")
    )
    weather = window_messages(sliding_weather_totals(observations), key="tick").select(
        "tick", F.lit("weather").alias("output"), "message"
    )
    return alerts.unionByName(stats).unionByName(weather)
