"""Write pages as WARC archives and read archives back in parallel.

Archives are plain WARC/1.0 files. Any number of tasks may read parts of one file:
each cuts its part at the record magic and notes, for every candidate record, where
its header says the next one begins. Following these pointers from the start of the
file, by jumps that double in length, keeps the real records. Magic inside a payload
is never reached.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.common import stored

MAGIC = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BREAK
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """SHA-1 of ``data`` in upper-case base32, as WARC digests are written."""
    # Five hexadecimal digits are four of base32. The lambda binds the digest once.
    group = lambda digits, i: F.conv(F.substring(digits, 5 * i + 1, 5), 16, 10).cast("int")
    letter = lambda value, shift: F.substring(F.lit(BASE32), F.shiftright(value, shift).bitwiseAND(31) + 1, F.lit(1))
    groups = F.transform(F.array(F.sha1(data)), lambda d: F.array(*[group(d, i) for i in range(8)]))[0]
    return F.array_join(F.transform(groups, lambda g: F.concat(*[letter(g, s) for s in (15, 10, 5, 0)])), "")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest ``page_id`` is written in full, as a response; the others become revisits
    that refer to it. Null html is an empty payload, a null url is left out, and rows
    with a null ``page_id`` are written under the id ``null`` and never referred to.
    Repeated rows are written again. ``path`` must not exist.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace("url", r"[\r\n]+", " ").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("digest", sha1_base32(F.encode("html", "UTF-8")))
    # Only repeated payloads matter here. While they are few, Spark sends them to the pages.
    repeated = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest")
    repeated = repeated.agg(F.max("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1")
    first = stored(repeated.select("digest", "first"), "repeated-payloads")

    def line(name: str, *value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n")), F.lit(""))

    name = F.coalesce(F.col("page_id").cast("string"), F.lit("null"))
    block = F.when(F.col("revisit"), F.lit("")).otherwise(F.concat(F.lit(HTTP), F.col("html")))
    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.lit("<urn:page:"), name, F.lit(">")),
        line("WARC-Date", F.lit("1970-01-01T00:00:00Z")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        F.when(
            F.col("revisit"),
            F.concat(
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
                line("WARC-Refers-To", F.lit("<urn:page:"), F.col("first"), F.lit(">")),
            ),
        ).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
        F.col("block"),
    )
    (
        rows.join(first, "digest", "left")
        .withColumn("revisit", F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id")))
        .withColumn("block", block)
        .select(record.alias("value"))
        .write.option("lineSep", BREAK)
        .text(path)
    )


def _follow(candidates: pd.DataFrame) -> pd.DataFrame:
    """The pieces of one file that are no whole records, with the record they belong to."""
    candidates = candidates.sort_values("piece")
    # What stands before the first magic of a file is no candidate and belongs to nothing.
    before = pd.DataFrame({"piece": candidates["piece"][:1], "record": None})
    candidates = candidates[1:].reset_index(drop=True)
    if candidates.empty:
        return before
    ends = np.cumsum(candidates["size"].to_numpy() + len(MAGIC))
    starts = np.concatenate([[0], ends[:-1]])
    # The successor of a candidate, as its place in the file; the last place is "none".
    end = len(starts)
    target = starts + candidates["extent"].fillna(-1).to_numpy(dtype=np.int64)
    place = np.minimum(np.searchsorted(starts, target), end - 1)
    jump = np.append(np.where((starts[place] == target) & (target > starts), place, end), end)
    reached = np.zeros(end + 1, dtype=bool)
    reached[0] = True
    while True:
        more = reached.copy()
        more[jump[reached]] = True
        if (more == reached).all() and (jump[jump] == jump).all():
            break
        reached, jump = more, jump[jump]
    record = np.maximum.accumulate(np.where(reached[:end], np.arange(end), 0))
    part = np.bincount(record, minlength=end)[record] > 1
    pieces = candidates["piece"].to_numpy()
    return pd.concat([before, pd.DataFrame({"piece": pieces[part], "record": pieces[record][part]})])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files under ``path``.

    Returns ``record_id``, ``type``, ``refers_to``, ``digest`` (as the header states)
    and ``payload`` (bytes; empty for revisits). An empty folder gives no rows. The
    pointers of one file, not its payloads, are followed in one task.
    """
    pieces = (
        spark.read.option("lineSep", MAGIC)
        .text(path)
        .select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("piece"))
        .withColumn("header", F.substring_index("value", BREAK, 1))
    )
    content = F.regexp_extract("header", r"(?im)^Content-Length:\s*(\d+)", 1).try_cast("long")
    extent = F.octet_length("header") + 2 * len(BREAK) + len(MAGIC) + content
    candidates = pieces.select(
        "file", "piece", F.octet_length("value").cast("long").alias("size"), extent.alias("extent")
    )
    # Magic inside payloads is rare, so nearly all records stay where they are read.
    parts = stored(candidates.groupBy("file").applyInPandas(_follow, "piece long, record long"), "record-parts")
    ordered = F.sort_array(F.collect_list(F.struct("piece", "value")))
    broken = pieces.join(parts.where("record is not null"), "piece").groupBy("record")
    broken = broken.agg(F.array_join(F.transform(ordered, lambda x: x["value"]), MAGIC).alias("value"))
    records = pieces.join(parts, "piece", "left_anti").select("value").union(broken.select("value"))

    def field(name: str, pattern: str) -> Column:
        value = F.regexp_extract("header", rf"(?im)^{name}:\s*{pattern}\r?$", 1)
        return F.when(value != "", value)

    header = F.substring_index("value", BREAK, 1)
    block = F.substring(F.col("value").cast("binary"), F.octet_length("header") + len(BREAK) + 1, F.col("length"))
    return (
        records.withColumn("header", header)
        .withColumn("length", content.cast("int"))
        .withColumn("block", block)
        # Length of the HTTP header in bytes; a block without one is all payload.
        .withColumn("http", F.octet_length(F.substring_index(F.col("block").cast("string"), BREAK, 1)))
        .select(
            field("WARC-Record-ID", "<urn:page:(.*)>").alias("record_id"),
            field("WARC-Type", r"(\S*)").alias("type"),
            field("WARC-Refers-To", "<urn:page:(.*)>").alias("refers_to"),
            field("WARC-Payload-Digest", r"sha1:(\S*)").alias("digest"),
            F.when(F.col("http") == F.octet_length("block"), F.col("block"))
            .otherwise(F.substring("block", F.col("http") + len(BREAK) + 1, F.col("length")))
            .alias("payload"),
        )
    )
