"""History jobs: clean the hourly history and build the traffic profiles.

The two reports (average volume per hour of day and per weather condition, each
with its highest and lowest key) read the same raw lines under different
parsing rules. ``history_profiles`` builds both from one scan with a single
shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.text import CONGESTION_THRESHOLD, field, fields, hour_of, to_int
from roadpulse.operators import history as hist
from roadpulse.operators import profiles
from roadpulse.operators.feed import encode_feed
from roadpulse.plans.sql_fragments import (
    HISTORY_OBSERVATIONS_CTE,
    HISTORY_PAIRS_CTE,
    field_sql,
    hour_sql,
    strip_sql,
    to_int_sql,
)
from roadpulse.sources import reports as report_files
from roadpulse.sources.tables import history_lines
from roadpulse.sources.workspace import checkpoint_root, new_work_folder


# --- cleaning ----------------------------------------------------------------


def header_drop(spark: SparkSession, folder: str) -> DataFrame:
    """History lines without header lines, wherever they occur."""
    return hist.drop_header(history_lines(spark, folder))


HEADER_DROP_SQL = "SELECT source_file, line_no, line FROM history_lines WHERE NOT starts_with(line, 'holiday')"


def hour_volume_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Hour-of-day and volume pairs under the hourly report's parsing rules."""
    return hist.hour_volume_pairs(history_lines(spark, folder))


HOUR_VOLUME_PAIRS_SQL = f"WITH {HISTORY_PAIRS_CTE} SELECT source_file, line_no, hour, traffic_volume FROM hour_pairs"


def weather_volume_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Weather and volume pairs under the weather report's parsing rules."""
    return hist.weather_volume_pairs(history_lines(spark, folder))


WEATHER_VOLUME_PAIRS_SQL = (
    f"WITH {HISTORY_PAIRS_CTE} SELECT source_file, line_no, weather_main, traffic_volume FROM weather_pairs"
)


def observations(spark: SparkSession, folder: str) -> DataFrame:
    """Clean typed observations of the history, not stored."""
    return hist.history_observations(history_lines(spark, folder))


def store_observations(lines: DataFrame, path: str) -> None:
    """Write the clean observations of ``lines`` as a Parquet table at ``path``."""
    hist.history_observations(lines).write.mode("errorifexists").parquet(path)


def history_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the history into observations, store them as a table and read it back."""
    path = new_work_folder(spark, "history-observations")
    store_observations(history_lines(spark, folder), path)
    return spark.read.parquet(path)


HISTORY_OBSERVATIONS_SQL = (
    f"WITH {HISTORY_OBSERVATIONS_CTE} "
    "SELECT source_file, line_no, date_time, weather_main, traffic_volume FROM history_observations"
)


def historical_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Historical readings that would have raised a congestion alert."""
    return hist.historical_congestion(observations(spark, folder), CONGESTION_THRESHOLD)


HISTORICAL_CONGESTION_SQL = (
    f"WITH {HISTORY_OBSERVATIONS_CTE} "
    "SELECT source_file, line_no, date_time, weather_main, traffic_volume "
    f"FROM history_observations WHERE traffic_volume > {CONGESTION_THRESHOLD}"
)


def parser_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """For every history line, which of the three parsers keeps it."""
    return hist.parser_coverage(history_lines(spark, folder))


PARSER_COVERAGE_SQL = """
SELECT source_file, line_no, line,
  coalesce(NOT starts_with(line, 'holiday') AND ({hour}) IS NOT NULL AND ({raw_volume}) IS NOT NULL, false) AS hour_kept,
  coalesce(NOT starts_with(line, 'holiday') AND ({raw_volume}) IS NOT NULL, false) AS weather_kept,
  coalesce(NOT starts_with(line, 'holiday') AND ({clean_volume}) IS NOT NULL, false) AS observation_kept
FROM history_lines
""".format(
    hour=hour_sql(field_sql("line", 7)),
    raw_volume=to_int_sql(field_sql("line", 8)),
    clean_volume=to_int_sql(strip_sql(field_sql("line", 8))),
)


def feed_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Clean history observations rendered as feed lines."""
    return encode_feed(observations(spark, folder), keep=("source_file", "line_no"))


FEED_ENCODING_SQL = (
    f"WITH {HISTORY_OBSERVATIONS_CTE} "
    "SELECT source_file, line_no, date_time || ',' || weather_main || ',' || CAST(traffic_volume AS VARCHAR) AS line "
    "FROM history_observations"
)


# --- averages and extremes ---------------------------------------------------


def hourly_average(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated average volume per two-digit hour of day."""
    return profiles.truncated_average(hour_volume_pairs(spark, folder), "hour")


HOURLY_AVERAGE_SQL = (
    f"WITH {HISTORY_PAIRS_CTE} "
    "SELECT hour, CAST(sum(traffic_volume) // count(*) AS BIGINT) AS avg_volume FROM hour_pairs GROUP BY hour"
)


def weather_average(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated average volume per raw weather text."""
    return profiles.truncated_average(weather_volume_pairs(spark, folder), "weather_main")


WEATHER_AVERAGE_SQL = (
    f"WITH {HISTORY_PAIRS_CTE} "
    "SELECT weather_main, CAST(sum(traffic_volume) // count(*) AS BIGINT) AS avg_volume "
    "FROM weather_pairs GROUP BY weather_main"
)


def peak_and_lowest_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The hours with the highest and the lowest truncated average volume."""
    return profiles.extremes(hourly_average(spark, folder), "hour", profiles.HOURLY_LABELS)


def _extremes_sql(averages_sql: str, key: str, high: str, low: str) -> str:
    return f"""
WITH {HISTORY_PAIRS_CTE}, averages AS ({averages_sql}),
ranked AS (
  SELECT {key}, avg_volume,
    row_number() OVER (ORDER BY avg_volume DESC, encode({key}) ASC) AS hi,
    row_number() OVER (ORDER BY avg_volume ASC, encode({key}) ASC) AS lo
  FROM averages
)
SELECT '{high}' AS label, {key}, avg_volume FROM ranked WHERE hi = 1
UNION ALL
SELECT '{low}' AS label, {key}, avg_volume FROM ranked WHERE lo = 1
"""


_HOURLY_AVERAGES = "SELECT hour, CAST(sum(traffic_volume) // count(*) AS BIGINT) AS avg_volume FROM hour_pairs GROUP BY hour"
_WEATHER_AVERAGES = (
    "SELECT weather_main, CAST(sum(traffic_volume) // count(*) AS BIGINT) AS avg_volume "
    "FROM weather_pairs GROUP BY weather_main"
)

PEAK_AND_LOWEST_HOUR_SQL = _extremes_sql(_HOURLY_AVERAGES, "hour", *profiles.HOURLY_LABELS)


def highest_and_lowest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The weather conditions with the highest and the lowest truncated average."""
    return profiles.extremes(weather_average(spark, folder), "weather_main", profiles.WEATHER_LABELS)


HIGHEST_AND_LOWEST_WEATHER_SQL = _extremes_sql(_WEATHER_AVERAGES, "weather_main", *profiles.WEATHER_LABELS)


# --- reports -----------------------------------------------------------------


def _report_sql(averages_sql: str, key: str, high: str, low: str) -> str:
    return f"""
WITH {HISTORY_PAIRS_CTE}, averages AS ({averages_sql}),
ranked AS (
  SELECT {key}, avg_volume,
    row_number() OVER (ORDER BY avg_volume DESC, encode({key}) ASC) AS hi,
    row_number() OVER (ORDER BY avg_volume ASC, encode({key}) ASC) AS lo
  FROM averages
)
SELECT 0 AS section, {key} AS label, CAST(avg_volume AS VARCHAR) AS value FROM averages
UNION ALL
SELECT 1, '{high}', {key} || '  (avg = ' || CAST(avg_volume AS VARCHAR) || ' vehicles/hour)' FROM ranked WHERE hi = 1
UNION ALL
SELECT 2, '{low}', {key} || '  (avg = ' || CAST(avg_volume AS VARCHAR) || ' vehicles/hour)' FROM ranked WHERE lo = 1
"""


def hourly_report_job(lines: DataFrame, output: str, overwrite: bool = False) -> DataFrame:
    """The whole hourly job over raw history lines: build and write the report.

    Returns the typed report ``(section, label, value)``; the written file holds
    the same rows as ``label<TAB>value`` lines in section, label order. The
    report is tiny, so it is checkpointed once and both the file and the
    returned rows come from that one pass over the history.
    """
    if not overwrite:
        report_files.refuse_existing(lines.sparkSession, output)
    checkpoint_root(lines.sparkSession)
    rpt = profiles.hourly_report(hist.hour_volume_pairs(lines)).checkpoint(eager=True)
    report_files.write_report(rpt, output, overwrite)
    return rpt


def weather_report_job(lines: DataFrame, output: str, overwrite: bool = False) -> DataFrame:
    """The whole weather job over raw history lines: build and write the report."""
    if not overwrite:
        report_files.refuse_existing(lines.sparkSession, output)
    checkpoint_root(lines.sparkSession)
    rpt = profiles.weather_report(hist.weather_volume_pairs(lines)).checkpoint(eager=True)
    report_files.write_report(rpt, output, overwrite)
    return rpt


def hourly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hourly job into a fresh report folder and return its rows."""
    output = new_work_folder(spark, "hourly-report")
    return hourly_report_job(history_lines(spark, folder), output)


HOURLY_REPORT_SQL = _report_sql(_HOURLY_AVERAGES, "hour", *profiles.HOURLY_LABELS)


def weather_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weather job into a fresh report folder and return its rows."""
    output = new_work_folder(spark, "weather-report")
    return weather_report_job(history_lines(spark, folder), output)


WEATHER_REPORT_SQL = _report_sql(_WEATHER_AVERAGES, "weather_main", *profiles.WEATHER_LABELS)


def both_reports(lines: DataFrame) -> DataFrame:
    """``(report, section, label, value)`` for both reports from one pass.

    Every line yields its hour pair and its weather pair side by side, so the
    lines are scanned once and aggregated in a single shuffle keyed by
    ``(report, key)``; the extremes are then one small aggregate per report.
    """
    parts = F.col("_parts")
    parsed = (
        hist.drop_header(lines)
        .withColumn("_parts", fields(F.col("line")))
        .select(
            to_int(field(parts, hist.VOLUME_FIELD)).alias("_volume"),
            hour_of(field(parts, hist.DATE_TIME_FIELD)).alias("_hour"),
            field(parts, hist.WEATHER_FIELD).alias("_weather"),
        )
    )
    volume = F.col("_volume")
    pairs = parsed.select(
        F.inline(
            F.filter(
                F.array(
                    F.struct(F.lit("hourly").alias("report"), F.col("_hour").alias("key"), volume.alias("traffic_volume")),
                    F.struct(F.lit("weather").alias("report"), F.col("_weather").alias("key"), volume.alias("traffic_volume")),
                ),
                lambda pair: pair["key"].isNotNull() & pair["traffic_volume"].isNotNull(),
            )
        )
    )
    averages = (
        pairs.groupBy("report", "key")
        .agg(F.sum("traffic_volume").cast("bigint").alias("_sum"), F.count("traffic_volume").alias("_n"))
        .select("report", "key", F.expr("cast(_sum div _n as bigint)").alias("avg_volume"))
    )
    best = averages.groupBy("report").agg(
        F.min(F.struct((-F.col("avg_volume")).alias("a"), F.col("key").alias("k"))).alias("high"),
        F.min(F.struct(F.col("avg_volume").alias("a"), F.col("key").alias("k"))).alias("low"),
    )
    hourly = F.col("report") == "hourly"
    high_label = F.when(hourly, F.lit(profiles.HOURLY_LABELS[0])).otherwise(F.lit(profiles.WEATHER_LABELS[0]))
    low_label = F.when(hourly, F.lit(profiles.HOURLY_LABELS[1])).otherwise(F.lit(profiles.WEATHER_LABELS[1]))

    def summary(section: int, label, key, avg):
        return F.struct(
            F.lit(section).alias("section"),
            label.alias("label"),
            F.format_string(profiles.SUMMARY_FORMAT, key, avg).alias("value"),
        )

    summaries = best.select(
        "report",
        F.inline(
            F.array(
                summary(profiles.SECTION_HIGHEST, high_label, F.col("high.k"), -F.col("high.a")),
                summary(profiles.SECTION_LOWEST, low_label, F.col("low.k"), F.col("low.a")),
            )
        ),
    )
    rows = averages.select(
        "report",
        F.lit(profiles.SECTION_AVERAGES).alias("section"),
        F.col("key").alias("label"),
        F.col("avg_volume").cast("string").alias("value"),
    )
    return rows.unionByName(summaries)


def history_profiles_job(
    lines: DataFrame, hourly_output: str, weather_output: str, overwrite: bool = False
) -> DataFrame:
    """Both reports from one read of the history, written to two folders.

    The combined report is small (one row per key), so it is checkpointed once
    and both report files are written from the checkpoint without re-reading
    the history.
    """
    if not overwrite:
        report_files.refuse_existing(lines.sparkSession, hourly_output, weather_output)
    checkpoint_root(lines.sparkSession)
    both = both_reports(lines).checkpoint(eager=True)
    for name, output in (("hourly", hourly_output), ("weather", weather_output)):
        report_files.write_report(both.where(F.col("report") == name).drop("report"), output, overwrite)
    return both


def history_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Both history reports from one read, each written to its own folder."""
    base = new_work_folder(spark, "history-profiles")
    return history_profiles_job(
        history_lines(spark, folder), os.path.join(base, "hourly"), os.path.join(base, "weather")
    )


HISTORY_PROFILES_SQL = (
    "SELECT 'hourly' AS report, * FROM ("
    + HOURLY_REPORT_SQL
    + ") UNION ALL SELECT 'weather' AS report, * FROM ("
    + WEATHER_REPORT_SQL
    + ")"
)


def report_file_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the hourly report as one text file and read its lines back."""
    output = new_work_folder(spark, "report-file")
    hourly_report_job(history_lines(spark, folder), output)
    return report_files.read_report_lines(spark, output)


REPORT_FILE_ROUNDTRIP_SQL = (
    "WITH rpt AS (" + HOURLY_REPORT_SQL + ") "
    "SELECT CAST(row_number() OVER (ORDER BY section, encode(label)) AS BIGINT) AS line_no, "
    "label || chr(9) || value AS text FROM rpt"
)
