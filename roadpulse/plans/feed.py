"""Feed jobs: validate, decode and tick the landed live feed, and derive the
monitor's outputs from it in batch.

The monitor groups records into 5-second ticks by arrival time. Its three
outputs are congestion alerts, the running average of everything received so
far, and the total volume per weather condition over the last 30 seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.text import CONGESTION_THRESHOLD
from roadpulse.operators import feed as fd
from roadpulse.operators import monitor as mon
from roadpulse.plans.sql_fragments import FEED_OBSERVATIONS_CTE, pad_sql, strip_sql, tick_sql, to_int_sql
from roadpulse.sources.tables import FEED_LINES, console_lines, feed_lines
from roadpulse.sources.workspace import new_work_folder

FEED_KEEP = ("landing_file", "line_no", "gateway", "arrival_ts")


def blank_line_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines that are not empty or whitespace-only."""
    return fd.drop_blank(feed_lines(spark, folder))


BLANK_LINE_FILTER_SQL = (
    "SELECT landing_file, line_no, gateway, arrival_ts, line FROM feed_lines "
    f"WHERE line IS NOT NULL AND {strip_sql('line')} <> ''"
)


def decoded_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded observations with their landing file, line, gateway and arrival."""
    return fd.decode_feed(feed_lines(spark, folder), keep=FEED_KEEP)


def feed_decoding(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines decoded into observations; malformed lines dropped."""
    return decoded_feed(spark, folder)


FEED_DECODING_SQL = (
    f"WITH {FEED_OBSERVATIONS_CTE} "
    "SELECT landing_file, line_no, gateway, arrival_ts, date_time, weather_main, traffic_volume "
    "FROM feed_observations"
)


def validation_job(lines: DataFrame, output: str) -> DataFrame:
    """Classify lines and write them as one table partitioned by status.

    ``<output>/status=valid`` is the clean table and ``<output>/status=rejected``
    the quarantine with its reasons; both come from a single pass over the feed.
    Returns every classified line, read back from what was written.
    """
    checked = fd.validate_feed(lines)
    checked.write.partitionBy("status").parquet(output)
    return read_validation_table(lines.sparkSession, output, checked.schema)


def read_validation_table(spark: SparkSession, output: str, schema) -> DataFrame:
    """The classified lines of a validation output, with ``status`` from the folders.

    Read with the classification's schema, so an output without any line (and
    so without status folders) reads as an empty table.
    """
    return spark.read.schema(schema).parquet(output).select("landing_file", "line_no", "line", "status", "reason")


def feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every feed line, writing clean and quarantine tables."""
    return validation_job(feed_lines(spark, folder), new_work_folder(spark, "feed-validation"))


def validation_sql(source: str, key_cols: str) -> str:
    t = strip_sql("line")
    return f"""
WITH base AS (SELECT {key_cols}, line, {t} AS t FROM {source}),
cut AS (
  SELECT *, regexp_replace(t, ',+\\z', '') AS tc FROM base
),
counted AS (
  SELECT *, CASE WHEN tc = '' THEN 0 ELSE len(string_split(tc, ',')) END AS n,
         {strip_sql("string_split(t, ',')[3]")} AS v
  FROM cut
),
classified AS (
  SELECT *,
    CASE WHEN t = '' OR starts_with(t, '#') THEN 'skipped'
         WHEN n < 3 THEN 'rejected'
         WHEN ({to_int_sql("v")}) IS NULL THEN 'rejected'
         ELSE 'valid' END AS status,
    CASE WHEN t = '' OR starts_with(t, '#') THEN NULL
         WHEN n < 3 THEN 'Expected 3 comma-separated fields, got ' || CAST(n AS VARCHAR) || ' in: ' || t
         WHEN ({to_int_sql("v")}) IS NULL THEN 'traffic_volume must be an integer, got: "' || v || '"'
         END AS reason
  FROM counted
)"""


FEED_VALIDATION_SQL = (
    validation_sql("feed_lines", "landing_file, line_no")
    + " SELECT landing_file, line_no, line, status, reason FROM classified"
)


def console_validation_job(entries: DataFrame, feed_output: str, errors_output: str) -> DataFrame:
    """Check typed console lines, forward the valid ones and keep the errors.

    Valid lines are written trimmed to ``feed_output`` as landed feed rows
    (landing file ``console/<session>``, line number = entry number, arrival =
    typing time), ordered by session and entry, so the monitor reads them like
    any gateway's feed. Rejected lines are written with their reasons to
    ``errors_output``. Returns every entry's classification. Each line is parsed once.
    """
    spark, classified = entries.sparkSession, fd.validate_console(entries)
    path = new_work_folder(spark, "console-checked")
    classified.write.parquet(path)
    checked = spark.read.schema(classified.schema).parquet(path)
    forwarded = checked.where(F.col("status") == fd.VALID).select(
        F.concat(F.lit("console/"), F.col("session_id").cast("string")).alias("landing_file"),
        F.col("entry_no").cast("bigint").alias("line_no"),
        F.lit(None).cast("string").alias("gateway"),
        F.col("typed_at").alias("arrival_ts"),
        F.col("sent_line").alias("line"),
    )
    forwarded.repartitionByRange("landing_file", "line_no").sortWithinPartitions("landing_file", "line_no").write.parquet(
        feed_output
    )
    checked.where(F.col("status") == fd.REJECTED).select("session_id", "entry_no", "typed_at", "reason").write.parquet(
        errors_output
    )
    return checked


def console_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Check each typed console line; valid ones are forwarded trimmed to a feed folder."""
    base = new_work_folder(spark, "console")
    return console_validation_job(console_lines(spark, folder), f"{base}/feed", f"{base}/errors")


CONSOLE_VALIDATION_SQL = (
    validation_sql("console_lines", "session_id, entry_no, typed_at")
    + " SELECT session_id, entry_no, typed_at, status, reason, "
    "CASE WHEN status = 'valid' THEN t END AS sent_line FROM classified"
)


def congestion_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded feed readings strictly above the congestion threshold."""
    return fd.congestion_alerts(decoded_feed(spark, folder), CONGESTION_THRESHOLD)


CONGESTION_ALERTS_SQL = FEED_DECODING_SQL + f" WHERE traffic_volume > {CONGESTION_THRESHOLD}"


def alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each congestion alert rendered as the monitor's boxed message."""
    return congestion_alerts(spark, folder).select(
        "landing_file", "line_no", "arrival_ts", mon.alert_message().alias("message")
    )


ALERT_MESSAGES_SQL = (
    f"WITH {FEED_OBSERVATIONS_CTE} SELECT landing_file, line_no, arrival_ts, "
    f"concat_ws(chr(10), '', '{mon.ALERT_BORDER}', '{mon.ALERT_TITLE}', '{mon.ALERT_BORDER}', "
    f"'|  Time    : ' || {pad_sql('date_time', 26)} || '|', "
    f"'|  Weather : ' || {pad_sql('weather_main', 26)} || '|', "
    f"'|  Volume  : ' || {pad_sql('CAST(traffic_volume AS VARCHAR)', 26)} || '|', "
    f"'{mon.ALERT_BORDER}') AS message "
    f"FROM feed_observations WHERE traffic_volume > {CONGESTION_THRESHOLD}"
)


def arrival_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed feed line with its 5-second arrival tick."""
    return feed_lines(spark, folder).select(
        "landing_file", "line_no", "arrival_ts", fd.tick_of(F.col("arrival_ts")).alias("tick"), "line"
    )


ARRIVAL_TICKS_SQL = f"SELECT landing_file, line_no, arrival_ts, {tick_sql('arrival_ts')} AS tick, line FROM feed_lines"


def ticked_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded feed observations with their arrival tick."""
    return fd.with_tick(decoded_feed(spark, folder))


def running_average(spark: SparkSession, folder: str) -> DataFrame:
    """Running average at every tick from the first to the last observation."""
    return mon.running_average(spark, ticked_observations(spark, folder))


_TICKED_CTE = f"{FEED_OBSERVATIONS_CTE}, ticked AS (SELECT *, {tick_sql('arrival_ts')} AS tick FROM feed_observations)"


def _running_average_sql(ticked_cte: str) -> str:
    return f"""
WITH {ticked_cte},
per_tick AS (SELECT tick, sum(traffic_volume) AS s, count(*) AS n FROM ticked GROUP BY tick),
bounds AS (SELECT min(tick) AS lo, max(tick) AS hi FROM per_tick),
all_ticks AS (SELECT unnest(range(lo, hi + 1)) AS tick FROM bounds WHERE lo IS NOT NULL),
filled AS (SELECT a.tick, coalesce(p.s, 0) AS s, coalesce(p.n, 0) AS n FROM all_ticks a LEFT JOIN per_tick p USING (tick)),
running AS (
  SELECT tick, sum(s) OVER w AS rs, sum(n) OVER w AS rn FROM filled
  WINDOW w AS (ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT CAST(tick AS BIGINT) AS tick, CAST(rs // rn AS BIGINT) AS avg_volume, CAST(rn AS BIGINT) AS records FROM running"""


RUNNING_AVERAGE_SQL = _running_average_sql(_TICKED_CTE)


def stats_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The [STATS] line at every tick of the running average."""
    return running_average(spark, folder).select("tick", mon.stats_message().alias("message"))


STATS_MESSAGES_SQL = (
    "SELECT tick, '[STATS] Running Average Traffic : ' || CAST(avg_volume AS VARCHAR) || "
    "' vehicles/hour  (total processed: ' || CAST(records AS VARCHAR) || ' records)' AS message FROM ("
    + RUNNING_AVERAGE_SQL
    + ")"
)


def sliding_weather_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total volume per weather over the last 30 seconds, every 5 seconds."""
    return mon.with_window_bounds(mon.sliding_weather_totals(ticked_observations(spark, folder)))


def _sliding_totals_sql(ticked_cte: str) -> str:
    return f"""
WITH {ticked_cte},
spread AS (SELECT tick + k AS t, weather_main, traffic_volume FROM ticked, range(6) r(k))
SELECT to_timestamp((t - 5) * 5) AS window_start, to_timestamp((t + 1) * 5) AS window_end,
       weather_main, CAST(sum(traffic_volume) AS BIGINT) AS total_volume
FROM spread GROUP BY t, weather_main"""


SLIDING_WEATHER_TOTALS_SQL = _sliding_totals_sql(_TICKED_CTE)


def window_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One [WEATHER] block per 30-second window that holds observations."""
    return mon.window_messages(sliding_weather_totals(spark, folder))


def _window_messages_sql(totals_sql: str, key: str) -> str:
    line = f"'  ' || {pad_sql('weather_main', 20)} || ' -> ' || CAST(total_volume AS VARCHAR) || ' vehicles'"
    return (
        f"SELECT {key}, '{mon.WEATHER_HEADING}' || chr(10) || "
        f"string_agg({line}, chr(10) ORDER BY encode(weather_main)) AS message "
        f"FROM ({totals_sql}) GROUP BY {key}"
    )


WINDOW_MESSAGES_SQL = _window_messages_sql(SLIDING_WEATHER_TOTALS_SQL, "window_end")


def monitor_messages_sql(ticked_cte: str) -> str:
    """Reference SQL for the monitor's three outputs over a ``ticked`` CTE."""
    alerts = (
        f"SELECT tick, 'alert' AS output, concat_ws(chr(10), '', '{mon.ALERT_BORDER}', '{mon.ALERT_TITLE}', "
        f"'{mon.ALERT_BORDER}', "
        f"'|  Time    : ' || {pad_sql('date_time', 26)} || '|', "
        f"'|  Weather : ' || {pad_sql('weather_main', 26)} || '|', "
        f"'|  Volume  : ' || {pad_sql('CAST(traffic_volume AS VARCHAR)', 26)} || '|', "
        f"'{mon.ALERT_BORDER}') AS message FROM ticked WHERE traffic_volume > {CONGESTION_THRESHOLD}"
    )
    stats = (
        "SELECT tick, 'stats' AS output, '[STATS] Running Average Traffic : ' || CAST(avg_volume AS VARCHAR) || "
        "' vehicles/hour  (total processed: ' || CAST(records AS VARCHAR) || ' records)' AS message FROM ("
        + _running_average_sql(ticked_cte)
        + ")"
    )
    totals = (
        f"WITH {ticked_cte}, spread AS (SELECT tick + k AS t, weather_main, traffic_volume FROM ticked, range(6) r(k)) "
        "SELECT t AS tick, weather_main, CAST(sum(traffic_volume) AS BIGINT) AS total_volume "
        "FROM spread GROUP BY t, weather_main"
    )
    weather = (
        "SELECT tick, 'weather' AS output, message FROM (" + _window_messages_sql(totals, "tick") + ")"
    )
    return f"WITH {ticked_cte} {alerts} UNION ALL {stats} UNION ALL {weather}"


def feed_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """The monitor's three outputs over the whole landed feed, in batch.

    The decoded feed is written once and the three outputs read that table.
    """
    return mon.monitor_messages(
        spark, ticked_observations(spark, folder), CONGESTION_THRESHOLD, landing=new_work_folder(spark, "feed-landing")
    )


def console_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """The monitor's three outputs over the lines operators typed and sent.

    Typed lines are validated first; the valid ones are forwarded to a feed
    folder with their typing time as arrival, and the monitor's outputs are
    computed over that forwarded feed (decoded once into a landed table).
    ``roadpulse.streaming.monitor.live_monitor`` runs on the same folder as a
    stream and gives the same rows.
    """
    base = new_work_folder(spark, "console-monitor")
    console_validation_job(console_lines(spark, folder), f"{base}/feed", f"{base}/errors")
    forwarded = spark.read.schema(FEED_LINES).parquet(f"{base}/feed")
    observations = fd.with_tick(fd.decode_feed(forwarded, keep=("arrival_ts",)))
    return mon.monitor_messages(spark, observations, CONGESTION_THRESHOLD, landing=f"{base}/landed")


CONSOLE_MONITOR_SQL = monitor_messages_sql(
    validation_sql("console_lines", "session_id, entry_no, typed_at").removeprefix("\nWITH ")
    + ", sent AS (SELECT typed_at AS arrival_ts, t AS line FROM classified WHERE status = 'valid'), "
    + "ticked AS (SELECT arrival_ts, "
    + strip_sql("string_split(line, ',')[1]")
    + " AS date_time, "
    + strip_sql("string_split(line, ',')[2]")
    + " AS weather_main, "
    + to_int_sql(strip_sql("string_split(line, ',')[3]"))
    + " AS traffic_volume, "
    + tick_sql("arrival_ts")
    + " AS tick FROM sent WHERE ("
    + to_int_sql(strip_sql("string_split(line, ',')[3]"))
    + ") IS NOT NULL)"
)


FEED_MONITOR_SQL = monitor_messages_sql(_TICKED_CTE)
