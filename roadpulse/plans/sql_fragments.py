"""DuckDB expressions mirroring ``roadpulse.functions.text``.

Used to build the reference SQL that states each job's result independently of
Spark. Regular expressions are RE2, where ``\\A`` and ``\\z`` anchor the text.
"""

from __future__ import annotations

from roadpulse.functions.text import NON_ASCII_DIGIT_VALUES, NON_ASCII_DIGITS


def strip_sql(x: str) -> str:
    """Trim characters U+0000 to U+0020 from both ends."""
    return (
        "regexp_replace(regexp_replace({x}, '\\A[\\x00-\\x20]+', ''), "
        "'[\\x00-\\x20]+\\z', '')".format(x=x)
    )


def to_int_sql(x: str) -> str:
    """32-bit integer with optional sign and any decimal digits, else NULL."""
    return (
        "CASE WHEN regexp_full_match({x}, '[+-]?\\p{{Nd}}+') "
        "THEN TRY_CAST(translate({x}, '{d}', '{v}') AS INTEGER) END"
    ).format(x=x, d=NON_ASCII_DIGITS, v=NON_ASCII_DIGIT_VALUES)


def field_sql(line: str, index: int) -> str:
    """Field ``index`` (from 0) of a comma-cut line, NULL when missing."""
    return f"string_split({line}, ',')[{index + 1}]"


def hour_sql(date_time: str) -> str:
    return (
        f"CASE WHEN length({date_time}) >= 13 "
        f"AND regexp_full_match(substr({date_time}, 12, 2), '\\p{{Nd}}{{2}}') "
        f"THEN substr({date_time}, 12, 2) END"
    )


def pad_sql(x: str, width: int) -> str:
    """Pad on the right with spaces to ``width`` characters, never cutting."""
    return f"({x} || repeat(' ', greatest(0, {width} - length({x}))))"


def tick_sql(ts: str) -> str:
    """5-second arrival tick of a timestamp."""
    return f"CAST(floor(epoch_us({ts}) / 5000000) AS BIGINT)"


# Observations decoded from the feed, one row per kept feed line.
FEED_OBSERVATIONS_CTE = """
feed_obs AS (
  SELECT landing_file, line_no, gateway, arrival_ts,
         {date_time} AS date_time, {weather} AS weather_main, {volume} AS traffic_volume
  FROM feed_lines
  WHERE line IS NOT NULL AND {stripped_line} <> ''
),
feed_observations AS (
  SELECT * FROM feed_obs WHERE traffic_volume IS NOT NULL
)""".format(
    date_time=strip_sql(field_sql("line", 0)),
    weather=strip_sql(field_sql("line", 1)),
    volume=to_int_sql(strip_sql(field_sql("line", 2))),
    stripped_line=strip_sql("line"),
)

# Clean observations of the history, one row per kept history line.
HISTORY_OBSERVATIONS_CTE = """
history_obs AS (
  SELECT source_file, line_no,
         {date_time} AS date_time, {weather} AS weather_main, {volume} AS traffic_volume
  FROM history_lines
  WHERE NOT starts_with(line, 'holiday')
),
history_observations AS (
  SELECT * FROM history_obs WHERE traffic_volume IS NOT NULL
)""".format(
    date_time=strip_sql(field_sql("line", 7)),
    weather=strip_sql(field_sql("line", 5)),
    volume=to_int_sql(strip_sql(field_sql("line", 8))),
)

# Hour and weather pairs under the two report parsers.
HISTORY_PAIRS_CTE = """
hour_pairs_all AS (
  SELECT source_file, line_no, {hour} AS hour, {volume} AS traffic_volume
  FROM history_lines WHERE NOT starts_with(line, 'holiday')
),
hour_pairs AS (
  SELECT * FROM hour_pairs_all WHERE hour IS NOT NULL AND traffic_volume IS NOT NULL
),
weather_pairs_all AS (
  SELECT source_file, line_no, {weather} AS weather_main, {volume} AS traffic_volume
  FROM history_lines WHERE NOT starts_with(line, 'holiday')
),
weather_pairs AS (
  SELECT * FROM weather_pairs_all WHERE traffic_volume IS NOT NULL
)""".format(
    hour=hour_sql(field_sql("line", 7)),
    volume=to_int_sql(field_sql("line", 8)),
    weather=field_sql("line", 5),
)
