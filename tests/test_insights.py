"""Forecasts and runs of congestion on small histories made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roadpulse.operators import gateways, stations
from roadpulse.plans import insights
from tests.conftest import sample_folder

READINGS = "source_file string, line_no long, date_time string, weather_main string, traffic_volume int"
START = dt.datetime(2013, 12, 30)


def _readings(spark, station, hours, volume=7000):
    rows = [(station, i, f"{START + dt.timedelta(hours=h)}", "Mist", volume + i) for i, h in enumerate(hours)]
    return spark.createDataFrame(rows, READINGS)


def test_congestion_goes_on_across_the_parts_of_a_stations_time(spark, monkeypatch):
    monkeypatch.setattr(stations, "PART_HOURS", 4)
    readings = _readings(spark, "a", [*range(30), 30, 30, 40, 44, 45]).union(_readings(spark, "b", [1, 3]))
    found = {(r.source_file, r.start_hour): (r.end_hour, r.hours, r.readings) for r in stations.congestion_episodes(readings).collect()}
    at = lambda h: f"{START + dt.timedelta(hours=h)}"
    assert found == {
        ("a", at(0)): (at(30), 31, 32),
        ("a", at(40)): (at(40), 1, 1),
        ("a", at(44)): (at(45), 2, 2),
        ("b", at(1)): (at(1), 1, 1),
        ("b", at(3)): (at(3), 1, 1),
    }


def test_only_short_gaps_of_a_series_are_filled(spark, monkeypatch):
    hours = [0, 0, 1, 4, 8, 9, 12, 30]
    readings = _readings(spark, "a", hours, volume=0).union(_readings(spark, "b", [2]))
    at = lambda h: f"{START + dt.timedelta(hours=h)}"
    expected = {0: (2, 0.5), 1: (1, 2), 2: (0, 7 / 3), 3: (0, 8 / 3), 4: (1, 3), 8: (1, 4), 9: (1, 5), 10: (0, 16 / 3), 11: (0, 17 / 3)}
    expected |= {12: (1, 6), 30: (1, 7)}
    for part in (1, 2, 4, 8192):
        monkeypatch.setattr(stations, "PART_HOURS", part)
        rows = stations.hourly_series(readings, longest_gap=2).collect()
        found = {r.hour: (r.readings, round(r.volume, 9)) for r in rows if r.source_file == "a"}
        assert found == {at(h): (n, round(v, 9)) for h, (n, v) in expected.items()}
        assert len(rows) == len(expected) + 1


def test_unusual_readings_keep_repeated_rows_and_ignore_a_shift(spark):
    weeks = [h * 168 for h in range(12)]
    usual = _readings(spark, "a", weeks, volume=100).union(_readings(spark, None, weeks, volume=100))
    odd = _readings(spark, "a", [168], volume=900).union(_readings(spark, None, [168, 336], volume=-900))
    few = _readings(spark, "b", weeks[:8], volume=100).union(_readings(spark, "b", [168], volume=900))
    readings = usual.union(odd).union(odd.where("source_file = 'a'")).union(few)
    values = lambda rows, by: sorted((str(r.source_file), r.traffic_volume - by, r.usual_volume - by, r.spread) for r in rows.collect())
    found = values(stations.unusual_readings(readings), 0)
    assert found == [("None", -900, 104.5, 3.5), ("None", -899, 104.5, 3.5), ("a", 900, 106.5, 3.5), ("a", 900, 106.5, 3.5)]
    shifted = readings.withColumn("traffic_volume", F.col("traffic_volume") + 1000)
    assert values(stations.unusual_readings(shifted), 1000) == found


def test_forecasts_are_better_than_the_mean_of_the_hour(spark):
    found = insights.volume_forecast(spark, sample_folder("odd")).toPandas()
    learnt = stations.timed(insights.observations(spark, sample_folder("odd"))).where("date_time < '2018-01-01 00:00:00'")
    by_hour = learnt.groupBy(F.substring("date_time", 12, 2)).agg(F.avg("traffic_volume")).collect()
    usual = found["date_time"].str[11:13].map({hour: volume for hour, volume in by_hour})
    error = (found["forecast"] - found["traffic_volume"]).abs().mean()
    assert len(found) > 1000 and found["forecast"].notna().all()
    assert error < 0.75 * (usual - found["traffic_volume"]).abs().mean()


def test_later_volumes_change_no_forecast(spark):
    readings = _readings(spark, "a", range(0, 900, 7)).union(_readings(spark, "new", range(500, 600)))
    cut = "2014-01-20 00:00:00"
    changed = readings.withColumn("traffic_volume", F.when(F.col("date_time") < cut, F.col("traffic_volume")).otherwise(-5))
    forecasts = lambda rows: sorted((r.source_file, r.line_no, r.forecast) for r in stations.volume_forecast(rows, cut).collect())
    assert forecasts(readings) == forecasts(changed) != []
    assert stations.volume_forecast(readings, "2001-01-01 00:00:00").count() == 0


def test_a_silence_is_found_within_and_between_hours(spark):
    at = lambda minutes: dt.datetime(2026, 3, 2) + dt.timedelta(minutes=minutes)
    arrivals = {"a": [0, 10, 50, 59], "b": [10, 30, 200, 201], "c": [7], None: [0, 0]}
    rows = [(f"feed/20260302T0001/{g}.txt", i, g, at(m), "t,Mist,1") for g, of in arrivals.items() for i, m in enumerate(of)]
    lines = spark.createDataFrame(rows, "landing_file string, line_no long, gateway string, arrival_ts timestamp, line string")
    found = {r.gateway: (r.longest_silence_us // 60_000_000, r.late_lines) for r in gateways.gateway_health(lines).collect()}
    assert found == {"a": (40, 1), "b": (170, 0), "c": (0, 0), None: (0, 2)}
