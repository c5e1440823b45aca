"""Jobs that read more out of the history and the feed than averages and alerts: spells of
congestion, the effect of weather, trends, forecasts and the state of the gateways.

Reference SQL for DuckDB stands beside each job where SQL can state its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.functions.text import CONGESTION_THRESHOLD
from roadpulse.operators import feed as fd
from roadpulse.operators import gateways, stations
from roadpulse.operators import history as hist
from roadpulse.plans.feed import validation_sql
from roadpulse.plans.sql_fragments import FEED_OBSERVATIONS_CTE, HISTORY_OBSERVATIONS_CTE
from roadpulse.sources.tables import feed_lines, history_lines


def observations(spark: SparkSession, folder: str) -> DataFrame:
    return hist.history_observations(history_lines(spark, folder))


# Observations with a real calendar time, and their hour since 1970.
TIMED_CTE = f"""{HISTORY_OBSERVATIONS_CTE},
timed AS (
  SELECT *, epoch_us(moment) // 3600000000 AS hour FROM (
    SELECT *, TRY_CAST(date_time AS TIMESTAMP) AS moment FROM history_observations
    WHERE regexp_full_match(date_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  ) WHERE moment IS NOT NULL
)"""


def congestion_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every spell of congestion: when it began and ended at each station, and how bad it got."""
    return stations.congestion_episodes(observations(spark, folder))


CONGESTION_EPISODES_SQL = f"""
WITH {TIMED_CTE},
hours AS (
  SELECT source_file, hour, count(*) AS readings, max(traffic_volume) AS peak_volume
  FROM timed WHERE traffic_volume > {CONGESTION_THRESHOLD} GROUP BY ALL
),
runs AS (SELECT *, hour - row_number() OVER (PARTITION BY source_file ORDER BY hour) AS run FROM hours)
SELECT source_file, strftime(make_timestamp(min(hour) * 3600000000), '%Y-%m-%d %H:00:00') AS start_hour,
       strftime(make_timestamp(max(hour) * 3600000000), '%Y-%m-%d %H:00:00') AS end_hour,
       count(*) AS hours, CAST(sum(readings) AS BIGINT) AS readings, max(peak_volume) AS peak_volume
FROM runs GROUP BY source_file, run"""


def hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """An even hourly series per station, for charts and forecasts that need every hour."""
    return stations.hourly_series(observations(spark, folder))


HOURLY_SERIES_SQL = f"""
WITH {TIMED_CTE},
hours AS (SELECT source_file, hour, count(*) AS readings, avg(traffic_volume) AS volume FROM timed GROUP BY ALL),
steps AS (
  SELECT *, lead(volume) OVER station AS next_volume, lead(hour) OVER station - hour AS width
  FROM hours WINDOW station AS (PARTITION BY source_file ORDER BY hour)
),
filled AS (SELECT *, unnest(range(CASE WHEN width <= 25 THEN width ELSE 1 END)) AS step FROM steps)
SELECT source_file, strftime(make_timestamp((hour + step) * 3600000000), '%Y-%m-%d %H:00:00') AS hour,
       CASE WHEN step = 0 THEN readings ELSE 0 END AS readings,
       CASE WHEN step = 0 THEN volume ELSE volume + (next_volume - volume) * step / width END AS volume
FROM filled"""


def unusual_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that hint at an incident or a faulty sensor."""
    return stations.unusual_readings(observations(spark, folder))


UNUSUAL_READINGS_SQL = f"""
WITH {TIMED_CTE},
peers AS (
  SELECT *, median(traffic_volume) OVER slot AS usual_volume, count(*) OVER slot AS peers
  FROM timed WINDOW slot AS (PARTITION BY source_file, dayofweek(moment), hour(moment))
),
spreads AS (
  SELECT *, median(abs(traffic_volume - usual_volume)) OVER (PARTITION BY source_file, dayofweek(moment), hour(moment)) AS spread
  FROM peers
)
SELECT source_file, line_no, date_time, traffic_volume, usual_volume, spread
FROM spreads WHERE peers >= 10 AND abs(traffic_volume - usual_volume) > 5 * spread"""


def weather_effect(spark: SparkSession, folder: str) -> DataFrame:
    """How far each weather condition raises or lowers traffic against the same hours."""
    return stations.weather_effect(observations(spark, folder))


WEATHER_EFFECT_SQL = f"""
WITH {HISTORY_OBSERVATIONS_CTE},
readings AS (
  SELECT substr(date_time, 12, 2) AS hour, weather_main, traffic_volume
  FROM history_observations WHERE regexp_full_match(substr(date_time, 12, 2), '[0-9]{{2}}')
),
usual AS (SELECT hour, avg(traffic_volume) AS usual FROM readings GROUP BY hour)
SELECT weather_main, count(*) AS readings, avg(traffic_volume) AS avg_volume, avg(usual) AS expected_volume,
       CASE WHEN avg(usual) <> 0 THEN avg(traffic_volume) / avg(usual) END AS ratio
FROM readings JOIN usual USING (hour) GROUP BY weather_main"""


def traffic_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic of each month against the same hours a year before."""
    return stations.traffic_trend(observations(spark, folder))


TRAFFIC_TREND_SQL = f"""
WITH {TIMED_CTE},
hours AS (SELECT source_file, hour, avg(traffic_volume) AS volume FROM timed GROUP BY ALL)
SELECT strftime(make_timestamp(now.hour * 3600000000), '%Y-%m') AS month, count(*) AS hours,
       count(DISTINCT now.source_file) AS stations, avg(now.volume) AS avg_volume, avg(old.volume) AS earlier_volume,
       CASE WHEN avg(old.volume) <> 0 THEN avg(now.volume) / avg(old.volume) END AS ratio
FROM hours now JOIN hours old ON now.source_file = old.source_file AND now.hour = old.hour + 364 * 24
GROUP BY month"""


def volume_forecast(spark: SparkSession, folder: str, cut: str = "2018-01-01 00:00:00") -> DataFrame:
    """Forecasts for the readings from ``cut`` on, learnt from those before."""
    return stations.volume_forecast(observations(spark, folder), cut)


def gateway_health(spark: SparkSession, folder: str) -> DataFrame:
    """How much each gateway sends, how late, how much is unusable and how long it was silent."""
    return gateways.gateway_health(feed_lines(spark, folder))


GATEWAY_HEALTH_SQL = f"""{validation_sql("feed_lines", "landing_file, gateway, arrival_ts")},
delays AS (
  SELECT gateway, arrival_ts, status,
         greatest(0, coalesce(epoch_us(try_strptime(
           regexp_extract(landing_file, '^[^/]*/([0-9]{{8}}T[0-9]{{4}})/', 1), '%Y%m%dT%H%M')) // 60000000
           - epoch_us(arrival_ts) // 60000000, 0)) AS delay,
         epoch_us(arrival_ts) - lag(epoch_us(arrival_ts)) OVER (PARTITION BY gateway ORDER BY arrival_ts) AS gap
  FROM classified
)
SELECT gateway, count(*) AS lines, count(*) FILTER (status = 'valid') AS valid,
       count(*) FILTER (status = 'skipped') AS skipped, count(*) FILTER (status = 'rejected') AS rejected,
       count(*) FILTER (delay > 0) AS late_lines, CAST(max(delay) AS BIGINT) AS max_delay_minutes,
       max(arrival_ts) AS last_arrival_ts, CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_silence_us
FROM delays GROUP BY gateway"""


def unique_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct readings of the feed, which gateways send again after each reconnect."""
    decoded = fd.decode_feed(feed_lines(spark, folder), keep=("gateway", "arrival_ts"))
    return gateways.unique_readings(decoded)


UNIQUE_READINGS_SQL = f"""
WITH {FEED_OBSERVATIONS_CTE}
SELECT gateway, date_time, weather_main, traffic_volume, min(arrival_ts) AS first_arrival_ts, count(*) AS times_received
FROM feed_observations GROUP BY ALL"""
