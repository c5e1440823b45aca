"""Parsers, validators and encoders for live feed lines.

A feed line is ``date_time,weather_main,traffic_volume``. The monitor decodes
lines leniently (``decode_feed``), while the console and the quarantine check
them strictly first (``validate_feed``) and say why a line is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.text import field, fields, java_field_count, parse_rows, strip, to_int

# Length of a monitor tick: records are grouped by arrival into 5-second batches.
TICK_SECONDS = 5

VALID = "valid"
SKIPPED = "skipped"
REJECTED = "rejected"


def is_blank(line: Column) -> Column:
    """Null, empty or only characters at or below U+0020 (a no-break space is text)."""
    return line.isNull() | (strip(line) == "")


def drop_blank(lines: DataFrame, line: str = "line") -> DataFrame:
    """Drop blank lines; every other row, comments and repeats included, stays."""
    return lines.where(~is_blank(F.col(line)))


def decode_feed(lines: DataFrame, keep: tuple[str, ...] = (), line: str = "line") -> DataFrame:
    """Decode feed lines into ``(date_time, weather_main, traffic_volume)``.

    Blank lines are dropped. Fields are cut at every comma and trimmed; the
    third must be a 32-bit integer, otherwise the line is dropped. Fields after
    the third are ignored and a leading ``#`` is not special.
    """
    cut = drop_blank(lines, line).withColumn("_parts", fields(F.col(line)))
    parts = F.col("_parts")
    return parse_rows(
        cut,
        keep,
        {
            "date_time": strip(field(parts, 0)),
            "weather_main": strip(field(parts, 1)),
            "traffic_volume": to_int(strip(field(parts, 2))),
        },
        lambda r: r["traffic_volume"].isNotNull(),
    )


def validation_columns(line: Column) -> tuple[Column, Column, Column]:
    """``(status, reason, sent_line)`` for one feed line.

    The line is trimmed first. Empty lines and ``#`` comments are skipped.
    Fewer than three fields (trailing empty fields do not count) or a third
    field that is not an integer once trimmed rejects the line with a reason.
    """
    text = strip(line)
    n_fields = java_field_count(text)
    volume_text = strip(field(fields(text), 2))
    skipped = (text == "") | text.startswith("#")
    too_few = n_fields < 3
    not_integer = to_int(volume_text).isNull()
    status = (
        F.when(skipped, F.lit(SKIPPED))
        .when(too_few | not_integer, F.lit(REJECTED))
        .otherwise(F.lit(VALID))
    )
    reason = (
        F.when(skipped, F.lit(None).cast("string"))
        .when(
            too_few,
            F.format_string("Expected 3 comma-separated fields, got %d in: %s", n_fields, text),
        )
        .when(not_integer, F.format_string('traffic_volume must be an integer, got: "%s"', volume_text))
    )
    sent = F.when(status == VALID, text)
    return status, reason, sent


def validate_feed(lines: DataFrame, keep: tuple[str, ...] = ("landing_file", "line_no", "line")) -> DataFrame:
    """Classify every line as valid, skipped or rejected, with a reason for rejects."""
    status, reason, _ = validation_columns(F.col("line"))
    return lines.select(*keep, status.alias("status"), reason.alias("reason"))


def validate_console(entries: DataFrame) -> DataFrame:
    """Check typed console lines; valid ones are forwarded trimmed as ``sent_line``."""
    status, reason, sent = validation_columns(F.col("line"))
    return entries.select(
        "session_id",
        "entry_no",
        "typed_at",
        status.alias("status"),
        reason.alias("reason"),
        sent.alias("sent_line"),
    )


def encode_feed(observations: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Render observations as feed lines ``date_time,weather_main,traffic_volume``.

    No quoting or padding; the volume is plain decimal. Decoding the line gives
    back the same three values.
    """
    line = F.concat(
        F.col("date_time"),
        F.lit(","),
        F.col("weather_main"),
        F.lit(","),
        F.col("traffic_volume").cast("string"),
    )
    return observations.select(*keep, line.alias("line"))


def tick_of(arrival_ts: Column) -> Column:
    """5-second arrival batch: floor(whole epoch seconds / 5)."""
    seconds = F.unix_seconds(arrival_ts)
    return F.floor(seconds / F.lit(TICK_SECONDS)).cast("bigint")


def with_tick(rows: DataFrame, arrival: str = "arrival_ts") -> DataFrame:
    return rows.withColumn("tick", tick_of(F.col(arrival)))


def congestion_alerts(observations: DataFrame, threshold: int) -> DataFrame:
    """Readings strictly above ``threshold``; stateless, nothing suppressed."""
    return observations.where(F.col("traffic_volume") > threshold)
