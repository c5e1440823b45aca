"""Schemas of the raw sensor tables and a reader that never infers them.

- ``history_lines``: one row per text line of an hourly history file.
- ``feed_lines``: one row per line landed from a live sensor gateway, with its
  arrival time.
- ``console_lines``: one row per line an operator typed at a console.

Nothing is parsed in advance: every job splits the ``line`` text itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

HISTORY_LINES = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

FEED_LINES = StructType(
    [
        StructField("landing_file", StringType()),
        StructField("line_no", LongType()),
        StructField("gateway", StringType()),
        StructField("arrival_ts", TimestampType()),
        StructField("line", StringType()),
    ]
)

CONSOLE_LINES = StructType(
    [
        StructField("session_id", LongType()),
        StructField("entry_no", IntegerType()),
        StructField("typed_at", TimestampType()),
        StructField("line", StringType()),
    ]
)

SCHEMAS = {
    "history_lines": HISTORY_LINES,
    "feed_lines": FEED_LINES,
    "console_lines": CONSOLE_LINES,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the raw sensor tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def history_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "history_lines")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def console_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "console_lines")
