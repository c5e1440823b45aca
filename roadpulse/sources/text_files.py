"""Raw text scans that keep each line's file and position.

History exports arrive as CSV text files, one per station. They are read as
plain text and split by the jobs themselves, because a CSV reader would apply
its own header, quoting and malformed-row rules.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Upper bound on the per-split position table that is broadcast to the scan.
# One row per file split (about 16 bytes of payload), so a million splits is
# roughly a hundred terabytes of text at the default 128 MB split size.
MAX_BROADCAST_SPLITS = 1_000_000


def scan_text_lines(
    spark: SparkSession,
    path: str,
    root: str | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Read every text file under ``path`` as ``(source_file, line_no, line)``.

    Lines are split on line feeds only, so a carriage return at the end of a
    line stays part of it; blank lines are kept. ``line_no`` counts from 1
    within each file. ``source_file`` is the file path, relative to ``root``
    when given. ``glob`` filters file names (for example ``"*.csv"``).

    Numbering is distributed: each file split counts its lines, a small table
    of per-split offsets is built from those counts, and every line adds its
    split's offset to its position within the split. No file is ever funnelled
    through a single task.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    # Rows of one split are contiguous within one scan partition, so the
    # position inside the split is the row id minus the split's first id.
    splits = raw.groupBy("_path", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    source = F.col("_path")
    if root is not None:
        prefix = _uri_prefix(root)
        source = F.when(
            F.col("_path").startswith(prefix),
            F.expr(f"substring(_path, {len(prefix) + 1})"),
        ).otherwise(F.col("_path"))
    # Names are decoded once per split, not once per line.
    offsets = splits.select(
        "_path",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        uri_to_path(source).alias("source_file"),
    )
    # A file of size S is cut into at most 1 + S / split_size splits, and scan
    # partitions are packed up to the split size, so files plus twice the
    # partitions bounds the number of splits before anything runs.
    split_bound = len(raw.inputFiles()) + 2 * raw.rdd.getNumPartitions()
    if split_bound <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    lines = raw.join(offsets, ["_path", "_block"])
    return lines.select(
        "source_file",
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
        "line",
    )


def uri_to_path(uri):
    """Undo the percent-encoding of a file URI; a literal ``+`` stays a plus."""
    return F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))


def _uri_prefix(root: str) -> str:
    """``file:`` URI prefix for a local folder, as Spark reports file paths."""
    if "://" in root or root.startswith("file:"):
        base = root
    else:
        base = "file:" + os.path.abspath(root)
    return base.rstrip("/") + "/"
