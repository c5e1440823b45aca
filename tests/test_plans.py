"""Physical plans: no Python in the hot path, pruned scans, partial aggregation."""

from __future__ import annotations

import contextlib
import io
import os

from roadpulse.operators import monitor as mon
from roadpulse.plans import feed, history
from tests.conftest import sample_folder


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_parsers_run_without_python(spark):
    folder = sample_folder("sf0.001")
    for df in (history.parser_coverage(spark, folder), feed.feed_validation(spark, folder), feed.feed_decoding(spark, folder)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_averages_combine_partially_before_the_shuffle(spark):
    plan = _plan(history.hourly_average(spark, sample_folder("sf0.001")))
    assert plan.count("HashAggregate") >= 2
    assert "partial_sum" in plan and "partial_count" in plan


def test_feed_scan_reads_only_the_needed_columns(spark):
    plan = _plan(mon.tick_totals(feed.ticked_observations(spark, sample_folder("sf0.001"))))
    assert "ReadSchema: struct<arrival_ts:timestamp,line:string>" in plan
    assert "landing_file" not in plan.split("ReadSchema")[1].split(">")[0]


def test_sample_folder_exists():
    assert os.path.isdir(sample_folder("sf0.001"))


def test_parsers_filter_in_the_scan_and_never_shuffle(spark):
    folder = sample_folder("sf0.001")
    for job in (history.hour_volume_pairs, history.weather_volume_pairs, history.history_observations):
        assert "Exchange" not in _plan(job(spark, folder))
    plan = _plan(history.hour_volume_pairs(spark, folder))
    assert "StartsWith(line" in plan[plan.index("Generate inline") :]
