"""Parsers for raw history lines.

A history line has nine comma-separated fields,
``holiday,temp,rain_1h,snow_1h,clouds_all,weather_main,weather_description,date_time,traffic_volume``.
Three parsers read it, each under its own rules:

- ``hour_volume_pairs`` (hourly report): hour cut from the untrimmed time text and
  the untrimmed volume.
- ``weather_volume_pairs`` (weather report): the untrimmed weather text and volume.
- ``history_observations`` (cleaning): trimmed time, weather and volume.

So the two reports may cover different lines of the same file, and a line with
spaces around its volume is a clean observation yet feeds neither report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.text import field, fields, hour_of, parse_rows, strip, to_int

HEADER_PREFIX = "holiday"

# Positions (from 0) of the fields the jobs read.
WEATHER_FIELD = 5
DATE_TIME_FIELD = 7
VOLUME_FIELD = 8


def is_header(line: Column) -> Column:
    """Header lines start with lower-case ``holiday``, wherever they occur.

    The test is case-sensitive on the raw line, so data lines whose holiday
    name starts with ``holiday`` are dropped as well.
    """
    return line.startswith(HEADER_PREFIX)


def drop_header(lines: DataFrame, line: str = "line") -> DataFrame:
    """Remove header lines; every other row, blank or repeated, stays."""
    return lines.where(~is_header(F.col(line)))


def _hour_pair(parts: Column) -> tuple[Column, Column]:
    return hour_of(field(parts, DATE_TIME_FIELD)), to_int(field(parts, VOLUME_FIELD))


def _weather_pair(parts: Column) -> tuple[Column, Column]:
    return field(parts, WEATHER_FIELD), to_int(field(parts, VOLUME_FIELD))


def _observation(parts: Column) -> tuple[Column, Column, Column]:
    return (
        strip(field(parts, DATE_TIME_FIELD)),
        strip(field(parts, WEATHER_FIELD)),
        to_int(strip(field(parts, VOLUME_FIELD))),
    )


def _with_parts(lines: DataFrame, line: str) -> DataFrame:
    return lines.withColumn("_parts", fields(F.col(line)))


def hour_volume_pairs(lines: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """``(hour, traffic_volume)`` pairs under the hourly report's rules.

    The hour is characters 12-13 (from 1) of field 7 and must be two digits;
    the volume is field 8 exactly as is (a space, tab or CR drops the line).
    """
    parsed = _with_parts(drop_header(lines), "line")
    hour, volume = _hour_pair(F.col("_parts"))
    return parse_rows(
        parsed,
        keep,
        {"hour": hour, "traffic_volume": volume},
        lambda r: r["hour"].isNotNull() & r["traffic_volume"].isNotNull(),
    )


def weather_volume_pairs(lines: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """``(weather_main, traffic_volume)`` pairs under the weather report's rules.

    The weather is field 5 exactly as is: case, surrounding spaces and Unicode
    form make distinct keys and the empty string is a key. The volume is field 8
    exactly as is.
    """
    parsed = _with_parts(drop_header(lines), "line")
    weather, volume = _weather_pair(F.col("_parts"))
    return parse_rows(
        parsed,
        keep,
        {"weather_main": weather, "traffic_volume": volume},
        lambda r: r["traffic_volume"].isNotNull(),
    )


def history_observations(lines: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Clean history lines into ``(date_time, weather_main, traffic_volume)``.

    Fields 7, 5 and 8 are trimmed of characters at or below U+0020; the volume
    must then be a 32-bit integer. The time stays text. Extra fields are ignored
    and repeated rows stay repeated.
    """
    parsed = _with_parts(drop_header(lines), "line")
    date_time, weather, volume = _observation(F.col("_parts"))
    return parse_rows(
        parsed,
        keep,
        {"date_time": date_time, "weather_main": weather, "traffic_volume": volume},
        lambda r: r["traffic_volume"].isNotNull(),
    )


def historical_congestion(observations: DataFrame, threshold: int) -> DataFrame:
    """Observations whose volume is strictly above ``threshold``."""
    return observations.where(F.col("traffic_volume") > threshold)


def parser_coverage(lines: DataFrame) -> DataFrame:
    """For every line, whether each of the three history parsers keeps it.

    One pass over the lines with no join: all three rules are evaluated on the
    same cut fields. Header lines are false in all three flags.
    """
    parsed = _with_parts(lines, "line")
    parts = F.col("_parts")
    body = ~is_header(F.col("line"))
    hour, hour_volume = _hour_pair(parts)
    _, weather_volume = _weather_pair(parts)
    _, _, observed_volume = _observation(parts)
    return parsed.select(
        "source_file",
        "line_no",
        "line",
        (body & hour.isNotNull() & hour_volume.isNotNull()).alias("hour_kept"),
        (body & weather_volume.isNotNull()).alias("weather_kept"),
        (body & observed_volume.isNotNull()).alias("observation_kept"),
    )
