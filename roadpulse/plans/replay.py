"""History replay: feed the cleaned history through the live monitor.

The backfill numbers every clean observation in file, line and text order and
gives record ``seq`` an arrival ``500 * seq`` milliseconds after the start of
the replay (one record every half second), so ten records share each 5-second
monitor tick.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.operators import history as hist
from roadpulse.operators import monitor as mon
from roadpulse.operators.feed import encode_feed
from roadpulse.plans.sql_fragments import field_sql, strip_sql, to_int_sql
from roadpulse.sources.tables import history_lines
from roadpulse.sources.workspace import checkpoint_root, new_work_folder

LOG = logging.getLogger(__name__)

# Milliseconds between two replayed records.
REPLAY_PACE_MS = 500
# Records per 5-second tick at that pace.
RECORDS_PER_TICK = 5000 // REPLAY_PACE_MS

# Lines of one file numbered together; bounds the rows any one task orders.
SEQ_BLOCK_LINES = 1 << 20
# Largest per-block offset table that is broadcast.
MAX_BROADCAST_BLOCKS = 1_000_000


def sequence_rows(rows: DataFrame, file_col: str, line_no_col: str, text_col: str) -> DataFrame:
    """Number rows from 0 in (file, line number, text) order, adding ``seq``.

    Rows are cut into blocks of ``SEQ_BLOCK_LINES`` line numbers per file. Each
    block is numbered on its own, and each block's offset comes from a small
    table of block sizes, so a large file spreads over many tasks instead of one.
    """
    blocked = rows.withColumn("_blk", F.floor(F.col(line_no_col) / SEQ_BLOCK_LINES).cast("bigint"))
    before = Window.orderBy(file_col, "_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        blocked.groupBy(file_col, "_blk")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(file_col, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
        .checkpoint(eager=True)
    )
    if offsets.count() <= MAX_BROADCAST_BLOCKS:
        offsets = F.broadcast(offsets)
    within = Window.partitionBy(file_col, "_blk").orderBy(line_no_col, text_col)
    return (
        blocked.withColumn("_rn", F.row_number().over(within))
        .join(offsets, [file_col, "_blk"])
        .withColumn("seq", F.col("_offset") + F.col("_rn") - 1)
        .drop("_blk", "_rn", "_offset")
    )


def backfill_records(lines: DataFrame) -> DataFrame:
    """``(seq, line, arrival_offset_ms, date_time, weather_main, traffic_volume)``.

    One record per clean history observation, repeated rows sent each time.
    """
    checkpoint_root(lines.sparkSession)
    obs = hist.history_observations(lines, keep=("source_file", "line_no", "line")).withColumnRenamed(
        "line", "_raw"
    )
    numbered = sequence_rows(obs, "source_file", "line_no", "_raw")
    encoded = encode_feed(numbered, keep=("seq", "date_time", "weather_main", "traffic_volume"))
    return encoded.select(
        "seq",
        "line",
        (F.col("seq") * REPLAY_PACE_MS).alias("arrival_offset_ms"),
        "date_time",
        "weather_main",
        "traffic_volume",
    )


@dataclass
class BackfillResult:
    """Where the replayed feed was written and how many records were sent."""

    path: str
    records: int


def write_backfill(records: DataFrame, path: str, mode: str = "errorifexists") -> BackfillResult:
    """Write the replayed feed as text files in arrival order.

    Each text line is the feed line with the record's arrival offset in
    milliseconds appended as a fourth field, which feed decoding ignores. Every file
    holds later records than the file before it, in the order of ``seq``. The number of
    records is counted during the write itself and logged.
    """
    observation = Observation("backfill")
    out = (
        records.orderBy("seq")
        .select(F.concat(F.col("line"), F.lit(","), F.col("arrival_offset_ms").cast("string")).alias("value"))
        .observe(observation, F.count(F.lit(1)).alias("records"))
    )
    out.write.mode(mode).text(path)
    result = BackfillResult(path, int(observation.get["records"]))
    LOG.info("%d records sent to %s", result.records, path)
    return result


def deliveries(records: DataFrame, count: int) -> Iterator[DataFrame]:
    """``records`` cut into at most ``count`` parts of whole ticks, the earliest first."""
    path = new_work_folder(records.sparkSession, "replay-records")
    records.write.parquet(path)
    records = records.sparkSession.read.schema(records.schema).parquet(path)
    last = records.agg(F.max("seq")).first()[0]
    ticks = 0 if last is None else last // RECORDS_PER_TICK + 1
    size = max(1, -(-ticks // count)) * RECORDS_PER_TICK
    for start in range(0, ticks * RECORDS_PER_TICK, size):
        yield records.where((F.col("seq") >= start) & (F.col("seq") < start + size))


def read_backfill(spark: SparkSession, path: str) -> DataFrame:
    """``(seq, line, arrival_offset_ms)`` read back from a written replay feed."""
    text = spark.read.option("lineSep", "\n").text(path)
    offset = F.substring_index(F.col("value"), ",", -1)
    line = F.expr("substring(value, 1, length(value) - length(substring_index(value, ',', -1)) - 1)")
    return text.select(
        (offset.cast("bigint") / REPLAY_PACE_MS).cast("bigint").alias("seq"),
        line.alias("line"),
        offset.cast("bigint").alias("arrival_offset_ms"),
    )


def feed_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the whole history into a feed folder and return what was sent."""
    path = new_work_folder(spark, "backfill")
    write_backfill(backfill_records(history_lines(spark, folder)), path)
    return read_backfill(spark, path)


_BACKFILL_CTE = f"""
backfill AS (
  SELECT CAST(row_number() OVER (ORDER BY encode(o.source_file), o.line_no, encode(o.raw)) - 1 AS BIGINT) AS seq,
         o.date_time || ',' || o.weather_main || ',' || CAST(o.traffic_volume AS VARCHAR) AS line,
         o.date_time, o.weather_main, o.traffic_volume
  FROM (
    SELECT source_file, line_no, line AS raw,
           {strip_sql(field_sql("line", 7))} AS date_time,
           {strip_sql(field_sql("line", 5))} AS weather_main,
           traffic_volume
    FROM (SELECT *, {to_int_sql(strip_sql(field_sql("line", 8)))} AS traffic_volume FROM history_lines WHERE NOT starts_with(line, 'holiday'))
    WHERE traffic_volume IS NOT NULL
  ) o
)"""


def _backfill_cte() -> str:
    return _BACKFILL_CTE


FEED_BACKFILL_SQL = (
    f"WITH {_backfill_cte()} SELECT seq, line, CAST(seq * {REPLAY_PACE_MS} AS BIGINT) AS arrival_offset_ms FROM backfill"
)


def replay_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill records as observations with their replay tick."""
    records = backfill_records(history_lines(spark, folder))
    return records.withColumn("tick", (F.col("seq") / RECORDS_PER_TICK).cast("bigint"))


def history_replay_running_average(spark: SparkSession, folder: str) -> DataFrame:
    """Running average reported at every tick of a paced history replay."""
    return mon.running_average(spark, replay_observations(spark, folder))


HISTORY_REPLAY_RUNNING_AVERAGE_SQL = f"""
WITH {_backfill_cte()},
per_tick AS (SELECT seq // {RECORDS_PER_TICK} AS tick, sum(traffic_volume) AS s, count(*) AS n FROM backfill GROUP BY 1),
running AS (
  SELECT tick, sum(s) OVER w AS rs, sum(n) OVER w AS rn FROM per_tick
  WINDOW w AS (ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT CAST(tick AS BIGINT) AS tick, CAST(rs // rn AS BIGINT) AS avg_volume, CAST(rn AS BIGINT) AS records FROM running"""


def history_replay_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding 30-second weather totals reported during a paced history replay."""
    return mon.sliding_weather_totals(replay_observations(spark, folder)).select(
        "tick", "weather_main", "total_volume"
    )


HISTORY_REPLAY_WINDOW_TOTALS_SQL = f"""
WITH {_backfill_cte()},
spread AS (SELECT seq // {RECORDS_PER_TICK} + k AS tick, weather_main, traffic_volume FROM backfill, range(6) r(k))
SELECT CAST(tick AS BIGINT) AS tick, weather_main, CAST(sum(traffic_volume) AS BIGINT) AS total_volume
FROM spread GROUP BY tick, weather_main"""


def history_replay_monitor(spark: SparkSession, folder: str, parts: int = 3) -> DataFrame:
    """Replay the history into a feed folder and monitor it as a stream.

    The feed is delivered in ``parts``, one after the other. The monitor runs after each
    delivery and continues from its checkpoints, so it reads the records in the order of
    their arrival.
    """
    from roadpulse.streaming.monitor import monitor_result, run_replay
    from roadpulse.streaming.runtime import StreamFolders

    base = new_work_folder(spark, "history-replay")
    folders = StreamFolders(base)
    sent = 0
    for delivery in deliveries(backfill_records(history_lines(spark, folder)), parts):
        sent += write_backfill(delivery, f"{base}/feed", mode="append").records
        run_replay(spark, f"{base}/feed", folders)
    LOG.info("%d records replayed", sent)
    return monitor_result(spark, folders)


def _replay_monitor_sql() -> str:
    from roadpulse.plans.feed import monitor_messages_sql

    ticked = (
        _backfill_cte().lstrip("\n")
        + f", ticked AS (SELECT seq // {RECORDS_PER_TICK} AS tick, date_time, weather_main, traffic_volume FROM backfill)"
    )
    return monitor_messages_sql(ticked)


HISTORY_REPLAY_MONITOR_SQL = _replay_monitor_sql()
