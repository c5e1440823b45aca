"""The history backfill: record count, numbering and file layout."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from roadpulse.operators import history as hist
from roadpulse.plans.replay import REPLAY_PACE_MS, backfill_records, deliveries, read_backfill, write_backfill
from roadpulse.sources.tables import read_table
from tests.conftest import sample_folder


def test_backfill_counts_numbers_and_orders_the_records(spark, scratch):
    lines = read_table(spark, sample_folder("odd"), "history_lines")
    path = os.path.join(scratch, "feed")
    result = write_backfill(backfill_records(lines), path)
    observations = hist.history_observations(lines, keep=("source_file", "line_no", "line"))
    assert result.records == observations.count()
    back = read_backfill(spark, path)
    seqs = sorted(r["seq"] for r in back.select("seq").collect())
    assert seqs == list(range(result.records))
    assert back.where(back.arrival_offset_ms != back.seq * REPLAY_PACE_MS).count() == 0
    # Brute force: the numbering follows (file, line number, line text) byte order.
    rows = sorted(
        (r["source_file"].encode(), r["line_no"], r["line"].encode(), r["date_time"], r["weather_main"], r["traffic_volume"])
        for r in observations.collect()
    )
    expected = [f"{d},{w},{v}" for _, _, _, d, w, v in rows]
    assert [r["line"] for r in back.orderBy("seq").collect()] == expected
    # Each file holds increasing offsets.
    for name in (f for f in os.listdir(path) if f.startswith("part-")):
        with open(os.path.join(path, name), encoding="utf-8") as fh:
            offsets = [int(line.rsplit(",", 1)[1]) for line in fh.read().split("\n") if line]
        assert offsets == sorted(offsets)


def test_the_monitor_reads_a_replay_in_order_of_arrival(spark, scratch):
    from roadpulse.streaming.monitor import run_replay
    from roadpulse.streaming.runtime import StreamFolders, read_sink

    records = backfill_records(read_table(spark, sample_folder("sf0.001"), "history_lines"))
    feed, folders = os.path.join(scratch, "feed"), StreamFolders(os.path.join(scratch, "job"))
    for delivery in deliveries(records, 3):
        write_backfill(delivery, feed, mode="append")
        run_replay(spark, feed, folders)
    landed = read_sink(spark, folders.sink("landed"), spark.read.parquet(folders.sink("landed")).schema, "written_at")
    batches = landed.groupBy("written_at").agg(F.min("tick").alias("first"), F.max("tick").alias("last"), F.count("*").alias("n"))
    # Files of one micro-batch are written at about the same time; each holds a range of ticks.
    ranges = [(r["first"], r["last"]) for r in batches.orderBy("written_at").collect()]
    commits = sorted(os.listdir(os.path.join(folders.checkpoint("landed"), "commits")))
    assert len([c for c in commits if not c.startswith(".")]) == 3
    third = records.count() // 30 + 1
    order = [first // third for first, _ in ranges]
    assert order == sorted(order) and set(order) == {0, 1, 2}
