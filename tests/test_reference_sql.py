"""Every batch job against its reference SQL in DuckDB, on the sample tables.

Runs on the smallest scale and on the odd tables (nulls, repeated rows and
keys). Rows are compared as multisets, with column names and order.
"""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from roadpulse.plans import feed, history, insights, replay
from roadpulse.sources.tables import SCHEMAS
from tests.conftest import sample_folder

JOBS = {
    "header_drop": (history.header_drop, history.HEADER_DROP_SQL),
    "hour_volume_pairs": (history.hour_volume_pairs, history.HOUR_VOLUME_PAIRS_SQL),
    "weather_volume_pairs": (history.weather_volume_pairs, history.WEATHER_VOLUME_PAIRS_SQL),
    "history_observations": (history.history_observations, history.HISTORY_OBSERVATIONS_SQL),
    "parser_coverage": (history.parser_coverage, history.PARSER_COVERAGE_SQL),
    "feed_encoding": (history.feed_encoding, history.FEED_ENCODING_SQL),
    "historical_congestion": (history.historical_congestion, history.HISTORICAL_CONGESTION_SQL),
    "hourly_average": (history.hourly_average, history.HOURLY_AVERAGE_SQL),
    "weather_average": (history.weather_average, history.WEATHER_AVERAGE_SQL),
    "peak_and_lowest_hour": (history.peak_and_lowest_hour, history.PEAK_AND_LOWEST_HOUR_SQL),
    "highest_and_lowest_weather": (history.highest_and_lowest_weather, history.HIGHEST_AND_LOWEST_WEATHER_SQL),
    "hourly_report": (history.hourly_report, history.HOURLY_REPORT_SQL),
    "weather_report": (history.weather_report, history.WEATHER_REPORT_SQL),
    "history_profiles": (history.history_profiles, history.HISTORY_PROFILES_SQL),
    "report_file_roundtrip": (history.report_file_roundtrip, history.REPORT_FILE_ROUNDTRIP_SQL),
    "blank_line_filter": (feed.blank_line_filter, feed.BLANK_LINE_FILTER_SQL),
    "feed_decoding": (feed.feed_decoding, feed.FEED_DECODING_SQL),
    "feed_validation": (feed.feed_validation, feed.FEED_VALIDATION_SQL),
    "console_validation": (feed.console_validation, feed.CONSOLE_VALIDATION_SQL),
    "congestion_alerts": (feed.congestion_alerts, feed.CONGESTION_ALERTS_SQL),
    "alert_messages": (feed.alert_messages, feed.ALERT_MESSAGES_SQL),
    "arrival_ticks": (feed.arrival_ticks, feed.ARRIVAL_TICKS_SQL),
    "running_average": (feed.running_average, feed.RUNNING_AVERAGE_SQL),
    "stats_messages": (feed.stats_messages, feed.STATS_MESSAGES_SQL),
    "sliding_weather_totals": (feed.sliding_weather_totals, feed.SLIDING_WEATHER_TOTALS_SQL),
    "window_messages": (feed.window_messages, feed.WINDOW_MESSAGES_SQL),
    "console_monitor": (feed.console_monitor, feed.CONSOLE_MONITOR_SQL),
    "feed_monitor": (feed.feed_monitor, feed.FEED_MONITOR_SQL),
    "feed_backfill": (replay.feed_backfill, replay.FEED_BACKFILL_SQL),
    "history_replay_running_average": (replay.history_replay_running_average, replay.HISTORY_REPLAY_RUNNING_AVERAGE_SQL),
    "history_replay_window_totals": (replay.history_replay_window_totals, replay.HISTORY_REPLAY_WINDOW_TOTALS_SQL),
    "history_replay_monitor": (replay.history_replay_monitor, replay.HISTORY_REPLAY_MONITOR_SQL),
    "congestion_episodes": (insights.congestion_episodes, insights.CONGESTION_EPISODES_SQL),
    "hourly_series": (insights.hourly_series, insights.HOURLY_SERIES_SQL),
    "unusual_readings": (insights.unusual_readings, insights.UNUSUAL_READINGS_SQL),
    "weather_effect": (insights.weather_effect, insights.WEATHER_EFFECT_SQL),
    "traffic_trend": (insights.traffic_trend, insights.TRAFFIC_TREND_SQL),
    "gateway_health": (insights.gateway_health, insights.GATEWAY_HEALTH_SQL),
    "unique_readings": (insights.unique_readings, insights.UNIQUE_READINGS_SQL),
}


def _normal(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    # Sums of doubles depend on their order in the last digits.
    return f"{value:.9g}" if isinstance(value, float) else repr(value)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("history_lines", "feed_lines", "console_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{os.path.join(folder, table)}.parquet'")
    return con


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    """The three raw tables with their schemas and no rows."""
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for table, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "empty"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, scale, name, request):
    folder = request.getfixturevalue("empty_folder") if scale == "empty" else sample_folder(scale)
    job, sql = JOBS[name]
    df = job(spark, folder)
    got = sorted(tuple(_normal(v) for v in row) for row in df.collect())
    con = _duck(folder)
    want = sorted(tuple(_normal(v) for v in row) for row in con.execute(sql).fetchall())
    assert df.columns == [d[0] for d in con.description]
    assert got == want
