"""Streaming jobs against their batch forms, across restarts and late files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from roadpulse.operators import feed as fd
from roadpulse.operators import monitor as mon
from roadpulse.sources.tables import FEED_LINES
from roadpulse.streaming import feed as streams
from roadpulse.streaming import monitor
from roadpulse.streaming.runtime import StreamFolders

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _rows(file_name, start_s, lines, step_s=2):
    return [
        (file_name, i + 1, "gw", T0 + dt.timedelta(seconds=start_s + step_s * i), line)
        for i, line in enumerate(lines)
    ]


# Landed feed files made up for the test, including a malformed volume and a comment.
FILES = [
    _rows("feed/a.txt", 0, ["t,Mist,7003", "t,Haze,15", "", "t,Rain,x", "t,Squall,6400"]),
    _rows("feed/b.txt", 20, ["t,Sleet,222", "# note", "t,Smoke,6666", "t,Rain,6000"]),
    # Silence of a minute, then a burst.
    _rows("feed/c.txt", 90, ["t,Rain,100", "t,Rain,100", "t,Clear,6001"]),
]
# Lands after file c although its lines arrived between a and b.
LATE = _rows("feed/d-late.txt", 12, ["t,Haze,50", "t,Rain,70"])


def _land(spark, landing, rows):
    spark.createDataFrame(rows, FEED_LINES).coalesce(1).write.mode("append").parquet(landing)


def _all_rows():
    return [r for f in FILES for r in f] + LATE


def _batch_observations(spark):
    return fd.with_tick(fd.decode_feed(spark.createDataFrame(_all_rows(), FEED_LINES), keep=("arrival_ts",)))


def _setup(spark, scratch, files=FILES + [LATE]):
    landing = os.path.join(scratch, "landing")
    for rows in files:
        _land(spark, landing, rows)
    return landing, StreamFolders(os.path.join(scratch, "job"))


def _set(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_read_keeps_every_row(spark, scratch):
    landing, folders = _setup(spark, scratch)
    out = streams.feed_stream_read(spark, landing, folders, max_files=1)
    cols = ["landing_file", "line_no", "line"]
    assert _set(out, cols) == sorted((r[0], r[1], r[4]) for r in _all_rows())


def test_window_totals_stream_equals_batch_with_a_late_file(spark, scratch):
    landing, folders = _setup(spark, scratch)
    got = streams.sliding_weather_totals_stream(spark, landing, folders, max_files=1)
    want = mon.with_window_bounds(mon.sliding_weather_totals(_batch_observations(spark)))
    cols = ["window_end", "weather_main", "total_volume"]
    assert _set(got, cols) == _set(want, cols)


def test_running_average_resumes_after_a_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(os.path.join(scratch, "job"))
    _land(spark, landing, FILES[0])
    first = streams.running_average_stream(spark, landing, folders).collect()
    assert [(r["avg_volume"], r["records"]) for r in first] == [((7003 + 15 + 6400) // 3, 3)]
    for rows in FILES[1:]:
        _land(spark, landing, rows)
    again = streams.running_average_stream(spark, landing, folders).collect()
    volumes = [7003, 15, 6400, 222, 6666, 6000, 100, 100, 6001]
    assert [(r["avg_volume"], r["records"]) for r in again] == [(sum(volumes) // len(volumes), len(volumes))]
    # Running again with nothing new keeps the figures.
    same = streams.running_average_stream(spark, landing, folders).collect()
    assert [(r["avg_volume"], r["records"]) for r in same] == [(sum(volumes) // len(volumes), len(volumes))]
    # A new checkpoint folder starts from zero and reads everything once.
    fresh = streams.running_average_stream(spark, landing, StreamFolders(os.path.join(scratch, "fresh"))).collect()
    assert [(r["records"]) for r in fresh] == [len(volumes)]


def test_alerts_and_quarantine_streams(spark, scratch):
    landing, folders = _setup(spark, scratch)
    alerts = streams.congestion_alerts_stream(spark, landing, folders, max_files=2)
    assert sorted(r["traffic_volume"] for r in alerts.collect()) == [6001, 6400, 6666, 7003]
    clean, quarantine = streams.feed_quarantine_stream(spark, landing, folders, max_files=2)
    assert [r["line"] for r in quarantine.collect()] == ["t,Rain,x"]
    assert clean.count() == 11


def test_live_monitor_equals_batch_messages(spark, scratch):
    landing, folders = _setup(spark, scratch)
    got = monitor.live_monitor(spark, landing, folders, max_files=1)
    want = mon.monitor_messages(spark, _batch_observations(spark), 6000)
    cols = ["tick", "output", "message"]
    assert _set(got, cols) == _set(want, cols)
    outputs = {r["output"] for r in got.collect()}
    assert outputs == {"alert", "stats", "weather"}


def test_landing_is_exactly_once_across_runs(spark, scratch):
    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(os.path.join(scratch, "job"))
    _land(spark, landing, FILES[0])
    streams.feed_landing(spark, landing, folders)
    streams.feed_landing(spark, landing, folders)
    _land(spark, landing, FILES[1])
    landed = streams.feed_landing(spark, landing, folders)
    assert landed.count() == 3 + 3
    assert landed.where(F.col("tick").isNull()).count() == 0


def test_a_backlog_appears_in_all_outputs_of_the_running_monitor(spark, scratch):
    import time

    from roadpulse.streaming.live import start_live_monitor_on_folder

    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(os.path.join(scratch, "live"))
    # Readings made up for the test: current ones first, then some from an hour before.
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    _land(spark, landing, [("f", 1, "g", now, "t,Mist,7003"), ("f", 2, "g", now + dt.timedelta(seconds=1), "t,Haze,15")])
    queries = start_live_monitor_on_folder(spark, landing, folders, trigger="1 second")
    old = now - dt.timedelta(hours=1)
    try:
        time.sleep(8)
        _land(spark, landing, [("e", 1, "g", old, "t,Squall,6400")])
        deadline = time.time() + 90
        while time.time() < deadline:
            time.sleep(2)
            last = monitor.monitor_result(spark, folders).where("output = 'stats'").orderBy(F.desc("tick")).first()
            if last and "3 records" in last["message"]:
                break
    finally:
        for query in queries:
            query.stop()
    result = monitor.monitor_result(spark, folders)
    assert result.where("output = 'alert'").count() == 2
    first = result.where("output = 'weather'").orderBy("tick").first()
    assert first["tick"] == int(old.replace(tzinfo=dt.timezone.utc).timestamp()) // 5
    assert "Squall               -> 6400" in first["message"]


def test_running_the_monitor_again_continues_its_figures(spark, scratch):
    landing, folders = os.path.join(scratch, "landing"), StreamFolders(os.path.join(scratch, "job"))
    # Readings made up for the test.
    _land(spark, landing, _rows("a", 0, ["t,Mist,10", "t,Mist,10"]))
    monitor.live_monitor(spark, landing, folders)
    _land(spark, landing, _rows("b", 20, ["t,Mist,7000", "t,Mist,0"]))
    got = monitor.live_monitor(spark, landing, folders)
    last = got.where("output = 'stats'").orderBy(F.desc("tick")).first()["message"]
    assert "1755 vehicles/hour  (total processed: 4 records)" in last
    totals = got.where("output = 'weather'").select(F.regexp_extract("message", r"-> (\d+) vehicles", 1).cast("int").alias("n"))
    assert totals.agg(F.sum("n")).first()[0] == 6 * 7020


def test_files_far_out_of_order_count_in_their_windows(spark, scratch):
    landing, folders = os.path.join(scratch, "landing"), StreamFolders(f"file://{scratch}/job")
    for name, start in (("d", 7200), ("c", 4800), ("b", 3600), ("a", 0)):
        _land(spark, landing, _rows(name, start, ["t,Mist,10"]))
    for _ in range(2):
        got = streams.sliding_weather_totals_stream(spark, landing, folders, max_files=1)
        assert got.agg(F.sum("total_volume")).first()[0] == 6 * 40


def test_running_average_survives_a_stop_after_the_last_commit(spark, scratch):
    landing, folders = os.path.join(scratch, "landing"), StreamFolders(os.path.join(scratch, "job"))
    _land(spark, landing, _rows("a", 0, ["t,Mist,10"]))
    streams.running_average_stream(spark, landing, folders)
    _land(spark, landing, _rows("b", 9, ["t,Mist,30"]))
    # The job commits its batch and stops before anybody reads the figures.
    streams.run_running_average(spark, landing, folders)
    assert [tuple(r) for r in streams.running_average_stream(spark, landing, folders).collect()] == [(20, 2)]


def test_each_window_is_written_once_when_it_has_ended(spark, scratch):
    from roadpulse.streaming.closing import read_closed

    landing, folders = os.path.join(scratch, "landing"), StreamFolders(os.path.join(scratch, "job"))
    # Readings made up for the test. The second file holds a line that arrived 50 seconds before the first one's last.
    files = [_rows("a", 0, ["t,Mist,10", "t,Mist,20"], step_s=60), _rows("b", 10, ["t,Mist,5"]), _rows("c", 200, ["t,Haze,7"])]
    ends_written = []
    for rows in files:
        _land(spark, landing, rows)
        streams.sliding_weather_totals_stream(spark, landing, folders, lateness="1 minute")
        closed = read_closed(spark, folders, "weather_totals", streams.WEATHER_TOTALS)
        ends_written.append(closed.select(F.unix_seconds("window.end").alias("end"), "total_volume").collect())
    start = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    assert ends_written[0] == ends_written[1] == []
    written = {row["end"] - start: row["total_volume"] for row in ends_written[2]}
    assert len(ends_written[2]) == len(written) == 6 + 2 + 6
    assert written == {5: 10, 10: 10, 15: 15, 20: 15, 25: 15, 30: 15, 35: 5, 40: 5} | {e: 20 for e in range(65, 95, 5)}
    # Another run with nothing new writes nothing again, and the open windows complete the result.
    result = streams.sliding_weather_totals_stream(spark, landing, folders, lateness="1 minute")
    assert read_closed(spark, folders, "weather_totals", streams.WEATHER_TOTALS).count() == len(written)
    assert result.agg(F.sum("total_volume")).first()[0] == 6 * 42


def test_the_feed_is_compared_with_the_history_across_a_restart_and_a_late_file(spark, scratch):
    from roadpulse.streaming.baseline import baseline_monitor, store_baselines

    # History and feed made up for the test: 100 on average at 08, 201 at 09, 150 in mist.
    line = lambda time, weather, volume: f"None,1,0,0,0,{weather},x,2017-05-06 {time}:00:00,{volume}"
    history = [line("08", "Mist", 90), line("08", "Haze", 110), line("09", "Mist", 210), line("09", "Haze", 193)]
    rows = [("h", i, text) for i, text in enumerate(history)]
    store_baselines(spark.createDataFrame(rows, "source_file string, line_no long, line string"), f"{scratch}/usual")
    landing, folders = os.path.join(scratch, "landing"), StreamFolders(os.path.join(scratch, "job"))
    _land(spark, landing, _rows("a", 0, ["2017-05-07 08:10:00,Mist,300", "2017-05-07 09:10:00,Mist,301", "2017-05-07 23:00:00,Fog,5"], 1))
    baseline_monitor(spark, landing, f"{scratch}/usual", folders)
    _land(spark, landing, _rows("b", 60, ["2017-05-07 09:10:00,Mist,7"]))
    _land(spark, landing, _rows("late", 2, ["2017-05-07 09:20:00,Mist,302"]))
    found = baseline_monitor(spark, landing, f"{scratch}/usual", folders, max_files=1)
    first = found.where(F.col("window_end") == F.lit(T0 + dt.timedelta(seconds=5))).collect()
    assert sorted(tuple(r)[1:] for r in first) == [("Fog", 1, 5, 5, None, None), ("Mist", 3, 903, 301, 150, 167)]
    assert found.agg(F.sum("total_volume")).first()[0] == 6 * (903 + 5 + 7)


def test_changed_windows_replace_their_rows_in_the_table(spark, scratch):
    from roadpulse.streaming import upsert

    landing, folders = os.path.join(scratch, "landing"), StreamFolders(os.path.join(scratch, "job"))

    def expected(landed):
        rows = spark.createDataFrame([r for rows in landed for r in rows], FEED_LINES)
        ticks = fd.with_tick(fd.decode_feed(rows, keep=("arrival_ts",)))
        return _set(mon.with_window_bounds(mon.sliding_weather_totals(ticks)), upsert.TOTALS.names)

    # The last file, made up for the test, changes a window of the first hour and adds another hour.
    landed = []
    for rows in [*FILES, LATE, _rows("e", 14, ["t,Haze,1", "t,Haze,2"], step_s=7200)]:
        _land(spark, landing, rows)
        landed.append(rows)
        table = upsert.window_totals_upsert(spark, landing, folders)
        assert _set(table, upsert.TOTALS.names) == expected(landed)
    # A merge that stopped after writing the table, before it was noted, is repeated without harm.
    os.rename(folders.sink("window_merges"), os.path.join(scratch, "unnoted"))
    upsert.merge_changes(spark, folders)
    assert _set(upsert.read_window_table(spark, folders), upsert.TOTALS.names) == expected(landed)


def test_figures_are_written_after_every_micro_batch(spark, scratch):
    landing, folders = _setup(spark, scratch)
    figures = streams.run_running_average(spark, landing, folders, max_files=1)
    assert figures.count() == 4
    records = sorted(r["records"] for r in figures.collect())
    assert records[-1] == 11 and len(set(records)) == 4


def test_messages_go_on_while_the_feed_is_silent(spark, scratch):
    import time

    from roadpulse.streaming.live import sent_messages, start_live_monitor_on_folder

    landing, folders = os.path.join(scratch, "landing"), StreamFolders(os.path.join(scratch, "live"))
    # Readings made up for the test, all of which arrive at once.
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    _land(spark, landing, [("f", 1, "g", now, "t,Mist,7003"), ("f", 2, "g", now, "t,Haze,15")])
    queries = start_live_monitor_on_folder(spark, landing, folders, trigger="5 seconds")
    try:
        deadline = time.time() + 120
        while time.time() < deadline and sent_messages(spark, folders).where("output = 'weather'").count() < 6:
            time.sleep(3)
    finally:
        for query in queries:
            query.stop()
    sent = sent_messages(spark, folders)
    arrived = int(now.replace(tzinfo=dt.timezone.utc).timestamp()) // 5
    weather = {r["tick"]: r["message"] for r in sent.where("output = 'weather'").collect()}
    assert sorted(weather) == list(range(arrived, arrived + 6))
    assert all("Haze                 -> 15" in m and "Mist                 -> 7003" in m for m in weather.values())
    stats = sent.where("output = 'stats'").collect()
    assert len(stats) >= 5 and len({r["tick"] for r in stats}) >= 5
    assert all("3509 vehicles/hour  (total processed: 2 records)" in r["message"] for r in stats)
    assert sent.where("output = 'alert'").count() == 1


def test_text_feed_folder_lands_with_arrival_stamps(spark, scratch):
    from roadpulse.streaming.runtime import read_text_feed

    folder = os.path.join(scratch, "text-feed")
    os.makedirs(folder)
    # Feed lines made up for the test, one blank and one with a bad volume.
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("t,Mist,7003\n\nt,Fog,x\nt,Haze,15\r\n")
    folders = StreamFolders(os.path.join(scratch, "job"))
    landed = streams.land_feed(spark, read_text_feed(spark, folder), folders)
    rows = sorted((r["weather_main"], r["traffic_volume"]) for r in landed.collect())
    assert rows == [("Haze", 15), ("Mist", 7003)]
    assert landed.where(F.col("arrival_ts").isNull() | F.col("tick").isNull()).count() == 0


def test_console_lines_forwarded_to_a_feed_folder_feed_the_streaming_monitor(spark, scratch):
    from roadpulse.plans.feed import console_validation_job

    # Console entries made up for the test: valid, padded, a note and a mistake.
    rows = [
        (1, 1, T0, "t,Mist,7003"),
        (1, 2, T0 + dt.timedelta(seconds=3), "  t,Haze,15 "),
        (1, 3, T0 + dt.timedelta(seconds=4), "# note"),
        (2, 1, T0 + dt.timedelta(seconds=41), "t,Fog,x"),
        (2, 2, T0 + dt.timedelta(seconds=47), "t,Fog,7000"),
    ]
    entries = spark.createDataFrame(rows, "session_id bigint, entry_no int, typed_at timestamp, line string")
    feed_dir = os.path.join(scratch, "console-feed")
    console_validation_job(entries, feed_dir, os.path.join(scratch, "errors"))
    streamed = monitor.live_monitor(spark, feed_dir, StreamFolders(os.path.join(scratch, "job")))
    typed = spark.createDataFrame([(r[2], r[3]) for r in rows], "arrival_ts timestamp, line string")
    batch = mon.monitor_messages(spark, fd.with_tick(fd.decode_feed(typed, keep=("arrival_ts",))), 6000)
    cols = ["tick", "output", "message"]
    assert _set(streamed, cols) == _set(batch, cols)


def test_alerts_stream_neither_loses_nor_repeats_across_runs(spark, scratch):
    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(os.path.join(scratch, "job"))
    _land(spark, landing, FILES[0])
    first = sorted(r["traffic_volume"] for r in streams.congestion_alerts_stream(spark, landing, folders).collect())
    assert first == [6400, 7003]
    streams.congestion_alerts_stream(spark, landing, folders)
    for rows in FILES[1:] + [LATE]:
        _land(spark, landing, rows)
    again = sorted(r["traffic_volume"] for r in streams.congestion_alerts_stream(spark, landing, folders).collect())
    assert again == [6001, 6400, 6666, 7003]


def test_live_monitor_resumes_from_its_checkpoints(spark, scratch):
    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(os.path.join(scratch, "job"))
    for rows in FILES[:2]:
        _land(spark, landing, rows)
    monitor.live_monitor(spark, landing, folders)
    for rows in FILES[2:] + [LATE]:
        _land(spark, landing, rows)
    got = monitor.live_monitor(spark, landing, folders)
    want = mon.monitor_messages(spark, _batch_observations(spark), 6000)
    cols = ["tick", "output", "message"]
    assert _set(got, cols) == _set(want, cols)


def test_an_empty_landing_folder_gives_empty_results(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    runs = {
        "lines": lambda f: streams.feed_stream_read(spark, landing, f),
        "alerts": lambda f: streams.congestion_alerts_stream(spark, landing, f),
        "average": lambda f: streams.running_average_stream(spark, landing, f),
        "windows": lambda f: streams.sliding_weather_totals_stream(spark, landing, f),
        "monitor": lambda f: monitor.live_monitor(spark, landing, f),
    }
    for name, run in runs.items():
        assert run(StreamFolders(os.path.join(scratch, name))).count() == 0, name
