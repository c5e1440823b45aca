"""A keyed table of window totals that follows the live feed.

The totals are kept as streaming state. After each run, the windows that its micro-batches
changed are taken from the state's change feed and merged into the table, so that every
key is there once with its latest total.

The table is stored by hour. A merge writes each hour that it changes anew, as one file
that names the last micro-batch in it; readers take the newest file of each hour. A merge
that is cut short can therefore be repeated: hours that it has already written are passed
over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from roadpulse.operators import feed as fd
from roadpulse.operators.monitor import WINDOW_SECONDS
from roadpulse.streaming.runtime import StreamFolders, read_landed_feed, read_sink, run_state

KEYS = ["window_end", "weather_main"]
TOTALS = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("weather_main", StringType()),
        StructField("total_volume", LongType()),
    ]
)
STORED = StructType([*TOTALS, StructField("hour", LongType()), StructField("upto", LongType())])
MERGES = StructType([StructField("upto", LongType())])


def _with_newest(table: DataFrame) -> DataFrame:
    """The rows of the newest file of each hour."""
    newest = table.groupBy("hour").agg(F.max("upto").alias("upto"))
    return table.join(newest, ["hour", "upto"])


def read_window_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The keyed table: one row per window and weather condition."""
    return _with_newest(read_sink(spark, folders.sink("window_table"), STORED)).select(*TOTALS.names)


def _changes(spark: SparkSession, checkpoint: str, since: int, upto: int, oldest: int) -> DataFrame:
    """Windows changed after micro-batch ``since``, with their latest totals and ``batch``."""
    state = spark.read.format("statestore")
    if since + 1 < oldest:
        # The feed of changes does not reach back that far; the state itself has every window.
        rows = state.option("batchId", upto).load(checkpoint).withColumn("batch_id", F.lit(upto).cast("long"))
    else:
        rows = state.option("readChangeFeed", True).option("changeStartBatchId", since + 1).option("changeEndBatchId", upto)
        rows = rows.load(checkpoint)
    latest = rows.groupBy("key").agg(F.max(F.struct("batch_id", "value")).alias("last"))
    return latest.select(
        F.col("key.window.start").alias("window_start"),
        F.col("key.window.end").alias("window_end"),
        F.col("key.weather_main").alias("weather_main"),
        F.col("last.value.sum").alias("total_volume"),
        F.floor(F.unix_seconds("key.window.end") / 3600).alias("hour"),
        F.col("last.batch_id").alias("batch"),
    )


def merge_changes(spark: SparkSession, folders: StreamFolders) -> None:
    """Bring the table up to date with the committed state."""
    checkpoint = folders.checkpoint("window_table")
    known = spark.read.format("state-metadata").load(checkpoint).agg(F.min("minBatchId"), F.max("maxBatchId")).first()
    oldest, upto = known
    since = read_sink(spark, folders.sink("window_merges"), MERGES).agg(F.max("upto")).first()[0]
    since = -1 if since is None else since
    if upto is None or upto <= since:
        return
    table = _with_newest(read_sink(spark, folders.sink("window_table"), STORED))
    written = table.groupBy("hour").agg(F.max("upto").alias("written"))
    changes = _changes(spark, checkpoint, since, upto, oldest).join(written, "hour", "left")
    changes = changes.where(F.coalesce(F.col("batch") > F.col("written"), F.lit(True))).select(*TOTALS.names, "hour")
    kept = table.join(changes.select("hour").distinct(), "hour", "left_semi").join(changes, KEYS, "left_anti")
    merged = changes.unionByName(kept.select(*changes.columns)).withColumn("upto", F.lit(upto).cast("long"))
    # One file for each hour, so that an hour is written as a whole or not at all.
    merged.repartition("hour").write.partitionBy("hour", "upto").mode("append").parquet(folders.sink("window_table"))
    spark.createDataFrame([(upto,)], MERGES).coalesce(1).write.mode("append").parquet(folders.sink("window_merges"))


def window_totals_upsert(
    spark: SparkSession, landing_dir: str, folders: StreamFolders, max_files: int | None = None
) -> DataFrame:
    """Count what has landed since the last run, merge it into the table and return the table.

    Lines count in the windows of their arrival however late they land.
    """
    observations = fd.decode_feed(read_landed_feed(spark, landing_dir, max_files), keep=("arrival_ts",))
    window = F.window("arrival_ts", f"{WINDOW_SECONDS} seconds", f"{fd.TICK_SECONDS} seconds")
    totals = observations.groupBy(window, "weather_main").agg(F.sum("traffic_volume").alias("total_volume"))
    run_state(totals, folders.checkpoint("window_table"))
    merge_changes(spark, folders)
    return read_window_table(spark, folders)
