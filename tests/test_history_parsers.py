"""The three history parsers on hand-made dirty lines."""

from __future__ import annotations

from roadpulse.operators import history as hist

# Dirty history lines made up for the test.
# Each case: line, hour pair, weather pair, observation (None means dropped).
CASES = [
    ("holiday,temp,rain_1h,snow_1h,clouds_all,weather_main,weather_description,date_time,traffic_volume", None, None, None),
    ("holiday eve,280,0,0,1,Clear,x,2012-10-02 10:00:00,100", None, None, None),
    ("Holiday,280,0,0,1,Clear,x,2012-10-02 10:00:00,100", ("10", 100), ("Clear", 100), ("2012-10-02 10:00:00", "Clear", 100)),
    ("None,280,0,0,1,Clear,x,2012-10-02 10:00:00, 200", None, None, ("2012-10-02 10:00:00", "Clear", 200)),
    ("None,280,0,0,1, Rain ,x,2012-10-02 10:00:00,300", ("10", 300), (" Rain ", 300), ("2012-10-02 10:00:00", "Rain", 300)),
    ("None,280,0,0,1,Rain,x,2012-10-02,400", None, ("Rain", 400), ("2012-10-02", "Rain", 400)),
    ("None,280,0,0,1,Rain,x,2012-10-02 10:00:00", None, None, None),
    ("None,280,0,0,1,Rain,x,2012-10-02 10:00:00,500,extra", ("10", 500), ("Rain", 500), ("2012-10-02 10:00:00", "Rain", 500)),
    ("None,280,0,0,1,Rain,x,2012-10-02 10:00:00,12.5", None, None, None),
    ("None,280,0,0,1,Rain,x,2012-10-02 10:00:00,2147483648", None, None, None),
    ("None,bad,,,,Rain,x,2012-10-02 10:00:00,-7", ("10", -7), ("Rain", -7), ("2012-10-02 10:00:00", "Rain", -7)),
    ("None,280,0,0,1,,x,2012-10-02 10:00:00,+8", ("10", 8), ("", 8), ("2012-10-02 10:00:00", "", 8)),
    ('None,280,0,0,1,Rain,"light, cold",2012-10-02 10:00:00,600', None, None, None),
    ("", None, None, None),
    ("None,280,0,0,1,Fog,x,2012-10-02 25:00:00,650", ("25", 650), ("Fog", 650), ("2012-10-02 25:00:00", "Fog", 650)),
    ("None,280,0,0,1,Fog,x,2012-10-02 9:00:00,700", None, ("Fog", 700), ("2012-10-02 9:00:00", "Fog", 700)),
    ("None,280,0,0,1,Snow,x,2012-10-02 11:00:00,７０", ("11", 70), ("Snow", 70), ("2012-10-02 11:00:00", "Snow", 70)),
    ("None,280,0,0,1,Snow,x,2012-10-02 11:00:00,71\r", None, None, ("2012-10-02 11:00:00", "Snow", 71)),
    ("None,280,0,0,1,\tSnow,x,2012-10-02 11:00:00,72", ("11", 72), ("\tSnow", 72), ("2012-10-02 11:00:00", "Snow", 72)),
]


def _lines(spark):
    rows = [("f.csv", i + 1, case[0]) for i, case in enumerate(CASES)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def _by_line_no(df, cols):
    return {r["line_no"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_hour_pairs(spark):
    got = _by_line_no(hist.hour_volume_pairs(_lines(spark)), ["hour", "traffic_volume"])
    want = {i + 1: c[1] for i, c in enumerate(CASES) if c[1] is not None}
    assert got == want


def test_weather_pairs(spark):
    got = _by_line_no(hist.weather_volume_pairs(_lines(spark)), ["weather_main", "traffic_volume"])
    want = {i + 1: c[2] for i, c in enumerate(CASES) if c[2] is not None}
    assert got == want


def test_observations(spark):
    got = _by_line_no(hist.history_observations(_lines(spark)), ["date_time", "weather_main", "traffic_volume"])
    want = {i + 1: c[3] for i, c in enumerate(CASES) if c[3] is not None}
    assert got == want


def test_parser_coverage_agrees_with_each_parser(spark):
    got = _by_line_no(hist.parser_coverage(_lines(spark)), ["hour_kept", "weather_kept", "observation_kept"])
    want = {i + 1: (c[1] is not None, c[2] is not None, c[3] is not None) for i, c in enumerate(CASES)}
    assert got == want


def test_header_drop_is_case_sensitive_on_the_raw_line(spark):
    rows = [("f", 1, "holiday,x"), ("f", 2, "Holiday,x"), ("f", 3, " holiday,x"), ("f", 4, ""), ("f", 4, "")]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    kept = sorted((r["line_no"], r["line"]) for r in hist.drop_header(df).collect())
    assert kept == [(2, "Holiday,x"), (3, " holiday,x"), (4, ""), (4, "")]
