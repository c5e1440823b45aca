"""Report files: one tab-separated text file per report folder.

A report is a small typed table ``(section, label, value)``: section 0 holds one
row per key, sections 1 and 2 the highest and lowest summary rows. It is
written as ``label<TAB>value`` lines in section, then label byte order.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.sources.text_files import scan_text_lines


def render_report_lines(report: DataFrame) -> DataFrame:
    """``(section, label, text)`` with text ``label<TAB>value``, unchanged otherwise."""
    return report.select(
        "section", "label", F.concat(F.col("label"), F.lit("\t"), F.col("value")).alias("text")
    )


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if one of ``paths`` exists, before a long job writes there."""
    for path in paths:
        try:
            spark.read.format("binaryFile").load(path)
        except AnalysisException as problem:
            if problem.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            raise FileExistsError(path)


def _put_in_place(spark: SparkSession, written: str, path: str) -> None:
    """Name folder ``written`` ``path``. What was there before is kept beside it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    moves = [(hadoop.Path(written), target)]
    if files.exists(target):
        moves.insert(0, (target, hadoop.Path(f"{path}.replaced-{uuid.uuid4().hex[:12]}")))
    for source, destination in moves:
        if not files.rename(source, destination):
            raise OSError(f"could not rename {source} to {destination}")


def write_report(report: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a report as exactly one UTF-8 text file in folder ``path``.

    Labels and values are written as they are: no quoting, trimming or escaping. A report
    holds one row per key plus two summary rows, so gathering it into one partition for
    the single output file is cheap.

    Fails when ``path`` exists, unless ``overwrite`` is set. Then the new report takes the
    place of the old one once it is complete. The old folder is not deleted but renamed to
    ``<path>.replaced-<id>``.
    """
    lines = (
        render_report_lines(report)
        .repartition(1)
        .sortWithinPartitions("section", "label")
        .select("text")
    )
    if not overwrite:
        lines.write.mode("errorifexists").text(path)
        return
    path = path.rstrip("/")
    written = f"{path}.new-{uuid.uuid4().hex[:12]}"
    lines.write.mode("errorifexists").text(written)
    _put_in_place(report.sparkSession, written, path)


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a written report, as ``(line_no, text)`` counting from 1."""
    return scan_text_lines(spark, path, glob="part-*").select("line_no", F.col("line").alias("text"))
