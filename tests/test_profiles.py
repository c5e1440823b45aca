"""Truncated averages, extremes with ties, and report files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import history as hist
from roadpulse.operators import profiles
from roadpulse.plans.history import hourly_report_job, weather_report_job
from roadpulse.sources import reports


def _pairs(spark, rows):
    return spark.createDataFrame(rows, "key string, traffic_volume int")


def _extremes(spark, rows):
    avgs = profiles.truncated_average(_pairs(spark, rows), "key")
    return {r["label"]: (r["key"], r["avg_volume"]) for r in profiles.extremes(avgs, "key", ("HI", "LO")).collect()}


def test_average_truncates_toward_zero(spark):
    avgs = profiles.truncated_average(_pairs(spark, [("a", 1), ("a", 2), ("b", -3), ("b", -4)]), "key")
    assert {r["key"]: r["avg_volume"] for r in avgs.collect()} == {"a": 1, "b": -3}


def test_average_uses_64_bit_sums(spark):
    avgs = profiles.truncated_average(_pairs(spark, [("a", 2147483647), ("a", 2147483647)]), "key")
    assert avgs.first()["avg_volume"] == 2147483647


def test_ties_go_to_the_smallest_key(spark):
    assert _extremes(spark, [("b", 9), ("a", 9), ("d", 1), ("c", 1)]) == {"HI": ("a", 9), "LO": ("c", 1)}


def test_ties_are_judged_after_truncation(spark):
    assert _extremes(spark, [("a", 10), ("b", 10), ("b", 11)]) == {"HI": ("a", 10), "LO": ("a", 10)}


def test_byte_order_puts_upper_case_and_empty_keys_first(spark):
    assert _extremes(spark, [("rain", 5), ("Rain", 5), ("", 5)]) == {"HI": ("", 5), "LO": ("", 5)}


def test_empty_input_has_no_extremes(spark):
    assert _extremes(spark, []) == {}


# History lines made up for the test.
SAMPLE = [
    "holiday,temp,rain_1h,snow_1h,clouds_all,weather_main,weather_description,date_time,traffic_volume",
    "None,271.1,0.0,0.2,12,Snow,flurries,2016-01-09 22:00:00,310",
    "None,270.4,0.0,0.0,3,Snow,flurries,2016-01-09 23:00:00,95",
    "None,269.9,0.0,0.1,55,Snow,steady snow,2016-01-10 22:00:00,401",
    "None,275.0,0.0,0.0,60,Snow,wet snow,2016-01-11 05:00:00,1234",
]


def _sample(spark):
    return spark.createDataFrame(
        [("h.csv", i + 1, line) for i, line in enumerate(SAMPLE)], "source_file string, line_no bigint, line string"
    )


def _read_file(folder):
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0]), "rb") as fh:
        return fh.read()


def test_hourly_report_file_bytes(spark, scratch):
    out = os.path.join(scratch, "hourly")
    hourly_report_job(_sample(spark), out)
    assert _read_file(out) == (
        b"05\t1234\n22\t355\n23\t95\n"
        b"PEAK_HOUR\t05  (avg = 1234 vehicles/hour)\n"
        b"LOWEST_HOUR\t23  (avg = 95 vehicles/hour)\n"
    )


def test_weather_report_file_bytes(spark, scratch):
    out = os.path.join(scratch, "weather")
    weather_report_job(_sample(spark), out)
    assert _read_file(out) == (
        b"Snow\t510\n"
        b"HIGHEST_WEATHER\tSnow  (avg = 510 vehicles/hour)\n"
        b"LOWEST_WEATHER\tSnow  (avg = 510 vehicles/hour)\n"
    )


def test_an_existing_report_folder_is_refused_before_the_job_runs(spark, scratch):
    out = os.path.join(scratch, "r")
    rpt = profiles.hourly_report(hist.hour_volume_pairs(_sample(spark)))
    reports.write_report(rpt, out)
    with pytest.raises(Exception):
        reports.write_report(rpt, out)
    unread = _sample(spark).where("raise_error('the history was read') is null")
    with pytest.raises(FileExistsError):
        hourly_report_job(unread, out)


def test_keys_are_written_unchanged(spark, scratch):
    rows = [(" Rain ", 1), ("", 3), ("Neigé", 2)]
    rpt = profiles.weather_report(spark.createDataFrame(rows, "weather_main string, traffic_volume int"))
    out = os.path.join(scratch, "w")
    reports.write_report(rpt, out)
    lines = _read_file(out).decode("utf-8").split("\n")
    assert lines[:3] == ["\t3", " Rain \t1", "Neigé\t2"]
    back = [r["text"] for r in reports.read_report_lines(spark, out).orderBy("line_no").collect()]
    assert back == lines[:-1]


def test_empty_report_gives_an_empty_file(spark, scratch):
    out = os.path.join(scratch, "empty")
    hourly_report_job(_sample(spark).where("false"), out)
    assert _read_file(out) == b""
