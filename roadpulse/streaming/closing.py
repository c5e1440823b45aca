"""Windowed totals of a stream, each written once when its window has ended.

A window has ended when lines have arrived that are younger than its end by the
allowed lateness. Its totals then go to a sink and leave the state, so the state holds
only the windows that can still grow. The sink and the open windows together are the
totals of everything read so far.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from roadpulse.streaming.runtime import StreamFolders, read_sink, read_state, run_available, state_partitions

LOG = logging.getLogger(__name__)

# How long after their arrival lines may land and still count. Gateways deliver some
# files minutes late, and a folder is often read for the first time out of order.
LATENESS = "1 day"

WINDOW = StructType([StructField("start", TimestampType()), StructField("end", TimestampType())])


def windowed(
    observations: DataFrame, keys: list[str], totals: list[Column], length: str, slide: str | None = None, lateness: str = LATENESS
) -> DataFrame:
    """``totals`` per window of arrivals and ``keys``, closed after ``lateness``.

    Totals are sums and counts, which Spark combines per partition before it shuffles.
    """
    arrivals = observations.withWatermark("arrival_ts", lateness)
    return arrivals.groupBy(F.window("arrival_ts", length, slide), *keys).agg(*totals)


def warn_of_dropped_lines(query: StreamingQuery, name: str) -> None:
    """Say so if lines landed after their windows had been closed."""
    dropped = sum(
        operator["numRowsDroppedByWatermark"] for progress in query.recentProgress for operator in progress["stateOperators"]
    )
    if dropped:
        LOG.warning("%s: %d totals came later than the allowed lateness and were left out", name, dropped)


def run_closing(totals: DataFrame, folders: StreamFolders, name: str) -> None:
    """Count everything available in ``windowed`` totals and write those that have ended."""
    spark = totals.sparkSession
    writer = totals.writeStream.format("parquet").outputMode("append")
    query = run_available(writer, folders.checkpoint(name), folders.sink(name), spark, state_partitions(spark))
    warn_of_dropped_lines(query, name)


def read_closed(spark: SparkSession, folders: StreamFolders, name: str, fields: StructType) -> DataFrame:
    """The totals whose windows have ended: ``window`` and ``fields``."""
    return read_sink(spark, folders.sink(name), StructType([StructField("window", WINDOW), *fields]))


def read_totals(spark: SparkSession, folders: StreamFolders, name: str, fields: StructType) -> DataFrame:
    """All totals so far, of ended and of open windows: ``window`` and ``fields``.

    ``fields`` lists the keys and totals in the order in which ``windowed`` got them.
    """
    # The state first: whatever it no longer holds has reached the sink by then.
    state = read_state(spark, folders.checkpoint(name), StructType([StructField("window", WINDOW), *fields]))
    closed = read_closed(spark, folders, name, fields)
    # A running query writes windows a moment before it forgets them.
    last = closed.agg(F.max("window.end")).first()[0]
    return closed.unionByName(state if last is None else state.where(F.col("window.end") > F.lit(last)))
