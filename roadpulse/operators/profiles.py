"""Traffic profiles: truncated averages per key, their extremes and reports.

Averages are 64-bit sums divided by counts with the fraction cut off (toward
zero), not ``avg()``. The highest and lowest keys are judged on those truncated
averages, and both ties go to the key smallest in byte order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.text import truncating_div

# Labels of the highest and lowest summary rows of each report, and the text
# of a summary value: the key, two spaces, then its average.
HOURLY_LABELS = ("PEAK_HOUR", "LOWEST_HOUR")
WEATHER_LABELS = ("HIGHEST_WEATHER", "LOWEST_WEATHER")
SUMMARY_FORMAT = "%s  (avg = %d vehicles/hour)"

SECTION_AVERAGES = 0
SECTION_HIGHEST = 1
SECTION_LOWEST = 2


def truncated_average(pairs: DataFrame, key: str, value: str = "traffic_volume") -> DataFrame:
    """``(key, avg_volume)``: sum over count per key, truncated toward zero.

    Keys without pairs are absent. The aggregation combines partial sums and
    counts on the map side, so only one small row per key and partition is
    shuffled, however skewed the keys are.
    """
    return (
        pairs.groupBy(key)
        .agg(F.sum(value).cast("bigint").alias("_sum"), F.count(value).alias("_n"))
        .select(key, truncating_div("_sum", "_n").alias("avg_volume"))
    )


def extremes(averages: DataFrame, key: str, labels: tuple[str, str]) -> DataFrame:
    """``(label, key, avg_volume)``: the highest and the lowest average.

    Two rows, or none for empty input. Both ties go to the smallest key: the
    minimum of ``(-avg, key)`` picks the highest average and, among equals, the
    smallest key. One global aggregate over the (small) table of averages.
    """
    high_label, low_label = labels
    best = averages.agg(
        F.min(F.struct((-F.col("avg_volume")).alias("a"), F.col(key).alias("k"))).alias("high"),
        F.min(F.struct(F.col("avg_volume").alias("a"), F.col(key).alias("k"))).alias("low"),
    ).where(F.col("high").isNotNull())
    rows = F.array(
        F.struct(
            F.lit(high_label).alias("label"),
            F.col("high.k").alias(key),
            (-F.col("high.a")).alias("avg_volume"),
        ),
        F.struct(
            F.lit(low_label).alias("label"),
            F.col("low.k").alias(key),
            F.col("low.a").alias("avg_volume"),
        ),
    )
    return best.select(F.inline(rows))


def report(averages: DataFrame, key: str, labels: tuple[str, str]) -> DataFrame:
    """``(section, label, value)`` rows of a report.

    Section 0 has one row per key with its average as decimal text; sections 1
    and 2 hold the highest and lowest rows as ``KEY  (avg = N vehicles/hour)``.
    """
    rows = averages.select(
        F.lit(SECTION_AVERAGES).alias("section"),
        F.col(key).alias("label"),
        F.col("avg_volume").cast("string").alias("value"),
    )
    summary = extremes(averages, key, labels).select(
        F.when(F.col("label") == labels[0], F.lit(SECTION_HIGHEST))
        .otherwise(F.lit(SECTION_LOWEST))
        .alias("section"),
        "label",
        F.format_string(SUMMARY_FORMAT, F.col(key), F.col("avg_volume")).alias("value"),
    )
    return rows.unionByName(summary)


def hourly_report(hour_pairs: DataFrame) -> DataFrame:
    """Averages per hour of day, then PEAK_HOUR and LOWEST_HOUR."""
    return report(truncated_average(hour_pairs, "hour"), "hour", HOURLY_LABELS)


def weather_report(weather_pairs: DataFrame) -> DataFrame:
    """Averages per weather condition, then HIGHEST_WEATHER and LOWEST_WEATHER."""
    return report(truncated_average(weather_pairs, "weather_main"), "weather_main", WEATHER_LABELS)
