"""Helpers that the corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.sources.workspace import new_work_folder

SHARES = 64  # parts in which a group is summed up


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made
    it, and Spark knows its size when it plans joins with it.
    """
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def with_totals(
    rows: DataFrame, group: str, member: str, totals: dict[str, tuple[Column, Callable[[str], Column]]]
) -> DataFrame:
    """``rows`` with totals of each row's ``group``.

    ``totals`` gives for each name how rows are summed up and how partial results are.
    A group is summed up and looked up in ``SHARES`` shares, dealt by ``member``, so that
    no task gathers a large one. ``group`` must not be null.
    """
    rows = rows.withColumn("share", F.pmod(F.xxhash64(member), F.lit(SHARES)))
    shares = rows.groupBy(group, "share").agg(*[first.alias(name) for name, (first, _) in totals.items()])
    of_group = Window.partitionBy(group)
    whole = shares.select(group, "share", *[then(name).over(of_group).alias(name) for name, (_, then) in totals.items()])
    return rows.join(whole, [group, "share"]).drop("share")
