"""Command line: run the history jobs and the feed monitor on folders of files.

    python -m roadpulse hourly-report  HISTORY OUTPUT [--overwrite]
    python -m roadpulse weather-report HISTORY OUTPUT [--overwrite]
    python -m roadpulse profiles       HISTORY HOURLY_OUTPUT WEATHER_OUTPUT [--overwrite]
    python -m roadpulse backfill       HISTORY FEED_FOLDER
    python -m roadpulse monitor        LANDING WORK [--max-files N]
    python -m roadpulse monitor        LANDING WORK --live [--trigger "5 seconds"]

HISTORY is a folder of history text files (every file in it is read). LANDING
is a folder where feed_lines rows land as Parquet files; WORK holds the
monitor's checkpoints and sinks, so running again resumes. With --live the monitor
prints its messages until it is stopped. --overwrite replaces an existing report; the
old one is kept beside it under another name.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    from roadpulse.session import get_session

    return get_session("roadpulse")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadpulse", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("hourly-report", "weather-report"):
        p = sub.add_parser(name)
        p.add_argument("history")
        p.add_argument("output")
        p.add_argument("--overwrite", action="store_true")
    p = sub.add_parser("profiles")
    p.add_argument("history")
    p.add_argument("hourly_output")
    p.add_argument("weather_output")
    p.add_argument("--overwrite", action="store_true")
    p = sub.add_parser("backfill")
    p.add_argument("history")
    p.add_argument("feed")
    p = sub.add_parser("monitor")
    p.add_argument("landing")
    p.add_argument("work")
    p.add_argument("--max-files", type=int, default=None)
    p.add_argument("--live", action="store_true", help="run continuously with a processing-time trigger")
    p.add_argument("--trigger", default="5 seconds")
    args = parser.parse_args(argv)

    from roadpulse.operators import feed as fd
    from roadpulse.plans import history as hist_jobs
    from roadpulse.plans import replay
    from roadpulse.sources.text_files import scan_text_lines
    from roadpulse.streaming import monitor
    from roadpulse.streaming.runtime import StreamFolders

    spark = _session()
    if args.command in ("hourly-report", "weather-report", "profiles", "backfill"):
        lines = scan_text_lines(spark, args.history, root=args.history)
    if args.command == "hourly-report":
        hist_jobs.hourly_report_job(lines, args.output, args.overwrite)
    elif args.command == "weather-report":
        hist_jobs.weather_report_job(lines, args.output, args.overwrite)
    elif args.command == "profiles":
        hist_jobs.history_profiles_job(lines, args.hourly_output, args.weather_output, args.overwrite)
    elif args.command == "backfill":
        result = replay.write_backfill(replay.backfill_records(lines), args.feed)
        print(f"records sent: {result.records}")
    elif args.command == "monitor" and args.live:
        from roadpulse.streaming.live import sent_messages, start_live_monitor_on_folder

        folders, last = StreamFolders(args.work), dt.datetime.now(dt.timezone.utc)
        start_live_monitor_on_folder(spark, args.landing, folders, trigger=args.trigger)
        while not spark.streams.awaitAnyTermination(fd.TICK_SECONDS):
            for row in sent_messages(spark, folders, since=last).orderBy("sent_at", "tick", "output").toLocalIterator():
                print(row["message"], flush=True)
                last = row["sent_at"].astimezone(dt.timezone.utc)
    elif args.command == "monitor":
        folders = StreamFolders(args.work)
        messages = monitor.live_monitor(spark, args.landing, folders, args.max_files)
        path = os.path.join(args.work, "messages", f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%f}")
        messages.sort("tick", "output").write.json(path)
        print(f"messages written to {path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
