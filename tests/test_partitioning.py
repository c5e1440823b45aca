"""Results do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadpulse.operators import feed as fd
from roadpulse.operators import history as hist
from roadpulse.operators import monitor as mon
from roadpulse.operators import profiles
from roadpulse.sources.tables import read_table
from tests.conftest import sample_folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reports_ignore_partitioning(spark):
    lines = read_table(spark, sample_folder("odd"), "history_lines")
    one = profiles.hourly_report(hist.hour_volume_pairs(lines.coalesce(1)))
    many = profiles.hourly_report(hist.hour_volume_pairs(lines.repartition(13, "line_no").orderBy(F.rand(7))))
    assert _rows(one) == _rows(many)


def test_monitor_outputs_ignore_partitioning(spark):
    lines = read_table(spark, sample_folder("odd"), "feed_lines")

    def outputs(df):
        obs = fd.with_tick(fd.decode_feed(df, keep=("arrival_ts",)))
        return _rows(mon.running_average(spark, obs)), _rows(mon.sliding_weather_totals(obs))

    assert outputs(lines.coalesce(1)) == outputs(lines.repartition(11, "gateway"))
