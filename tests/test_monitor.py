"""The monitor's outputs and messages on the a short feed and odd feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roadpulse.operators import feed as fd
from roadpulse.operators import monitor as mon

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)

# Readings made up for the test, one per 5-second tick.
DEMO = [
    "2025-07-14 06:20:00,Mist,7001",
    "2025-07-14 06:40:00,Squall,12",
    "2025-07-14 07:10:00,Drizzle,6999",
    "2025-07-14 07:15:00,Haze,0",
    "2025-07-14 07:55:00,Smoke,2346",
]


def _demo(spark, gaps=0):
    rows = [(T0 + dt.timedelta(seconds=5 * i * (1 + gaps)), line) for i, line in enumerate(DEMO)]
    lines = spark.createDataFrame(rows, "arrival_ts timestamp, line string")
    return fd.with_tick(fd.decode_feed(lines, keep=("arrival_ts",)))


def test_running_average_over_the_demo(spark):
    got = [(r["avg_volume"], r["records"]) for r in mon.running_average(spark, _demo(spark)).orderBy("tick").collect()]
    assert got == [(7001, 1), (3506, 2), (4670, 3), (3503, 4), (3271, 5)]


def test_silent_ticks_repeat_the_previous_figures(spark):
    got = [(r["avg_volume"], r["records"]) for r in mon.running_average(spark, _demo(spark, gaps=2)).orderBy("tick").collect()]
    assert len(got) == 13
    assert got[:4] == [(7001, 1), (7001, 1), (7001, 1), (3506, 2)]
    assert got[-1] == (3271, 5)


def test_running_average_spans_several_blocks(spark):
    start = dt.datetime(2026, 3, 2)
    rows = [(start + dt.timedelta(seconds=5 * k), f"t,W,{k}") for k in range(0, 50000, 997)]
    obs = fd.with_tick(fd.decode_feed(spark.createDataFrame(rows, "arrival_ts timestamp, line string"), keep=("arrival_ts",)))
    got = {r["tick"]: (r["avg_volume"], r["records"]) for r in mon.running_average(spark, obs).collect()}
    first = min(got)
    assert len(got) == rows[-1][0].timestamp() // 5 - rows[0][0].timestamp() // 5 + 1
    volumes = [k for k in range(0, 50000, 997)]
    # Brute force: the figures at the last tick and just after the third record.
    assert got[max(got)] == (sum(volumes) // len(volumes), len(volumes))
    assert got[first + 997 * 2] == (sum(volumes[:3]) // 3, 3)


def test_empty_feed_has_no_running_average(spark):
    empty = _demo(spark).where("false")
    assert mon.running_average(spark, empty).count() == 0


def test_window_totals_cover_six_ticks_and_add_up(spark):
    obs = _demo(spark)
    totals = mon.sliding_weather_totals(obs)
    mist = sorted(r["tick"] for r in totals.where(F.col("weather_main") == "Mist").collect())
    first = obs.agg(F.min("tick")).first()[0]
    assert mist == list(range(first, first + 6))
    total = obs.agg(F.sum("traffic_volume")).first()[0]
    assert totals.agg(F.sum("total_volume")).first()[0] == 6 * total


def test_demo_messages_at_the_first_tick(spark):
    obs = _demo(spark)
    first = obs.agg(F.min("tick")).first()[0]
    msgs = {r["output"]: r["message"] for r in mon.monitor_messages(spark, obs, 6000).where(F.col("tick") == first).collect()}
    assert msgs["alert"] == "\n".join(
        [
            "",
            "+--------------------------------------+",
            "|       ** CONGESTION ALERT **         |",
            "+--------------------------------------+",
            "|  Time    : 2025-07-14 06:20:00       |",
            "|  Weather : Mist                      |",
            "|  Volume  : 7001                      |",
            "+--------------------------------------+",
        ]
    )
    assert msgs["stats"] == "[STATS] Running Average Traffic : 7001 vehicles/hour  (total processed: 1 records)"
    assert msgs["weather"] == "[WEATHER] Traffic by condition (last 30 s):\n  Mist                 -> 7001 vehicles"


def test_long_values_are_never_cut(spark):
    rows = [(T0, "2026-01-01 08:00:00 and a long remark,A very long weather description,6001")]
    obs = fd.with_tick(fd.decode_feed(spark.createDataFrame(rows, "arrival_ts timestamp, line string"), keep=("arrival_ts",)))
    msg = obs.select(mon.alert_message().alias("m")).first()["m"]
    assert "|  Time    : 2026-01-01 08:00:00 and a long remark|" in msg
    block = mon.window_messages(mon.sliding_weather_totals(obs), key="tick").first()["message"]
    assert "  A very long weather description -> 6001 vehicles" in block


def test_window_lines_are_in_byte_order(spark):
    rows = [(T0, "t,rain,1"), (T0, "t,Rain,2"), (T0, "t,,3"), (T0, "t,Clear,4")]
    obs = fd.with_tick(fd.decode_feed(spark.createDataFrame(rows, "arrival_ts timestamp, line string"), keep=("arrival_ts",)))
    block = mon.window_messages(mon.sliding_weather_totals(obs), key="tick").first()["message"]
    names = [line[2:22].rstrip() for line in block.split("\n")[1:]]
    assert names == ["", "Clear", "Rain", "rain"]


def test_tick_uses_whole_seconds(spark):
    rows = [(dt.datetime(2026, 3, 2, 8, 56, 49, 999501), "x"), (dt.datetime(2026, 3, 2, 8, 56, 50), "y")]
    df = fd.with_tick(spark.createDataFrame(rows, "arrival_ts timestamp, line string"))
    ticks = [r["tick"] for r in df.orderBy("arrival_ts").collect()]
    assert ticks[1] - ticks[0] == 1


def test_lines_without_arrival_are_stamped_when_read(spark):
    from roadpulse.streaming.live import stamp_arrivals

    bare = spark.createDataFrame([("t,Rain,1",)], "line string")
    stamped = stamp_arrivals(bare).first()
    assert stamped["arrival_ts"] is not None
    kept = stamp_arrivals(_demo(spark)).select("arrival_ts").first()["arrival_ts"]
    assert kept == T0
