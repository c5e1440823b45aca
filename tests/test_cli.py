"""The command line runs the history jobs on a folder of text files."""

from __future__ import annotations

import os

import pytest

from roadpulse.__main__ import main

# History lines made up for the test, with a repeated header.
HISTORY = [
    "holiday,temp,rain_1h,snow_1h,clouds_all,weather_main,weather_description,date_time,traffic_volume",
    "None,281.7,0.0,0.0,31,Mist,thin mist,2017-05-06 18:00:00,2001",
    "None,280.2,1.1,0.0,88,Squall,gusts,2017-05-06 19:00:00,640",
    "holiday,temp,rain_1h,snow_1h,clouds_all,weather_main,weather_description,date_time,traffic_volume",
    "None,283.3,0.0,0.0,20,Mist,thin mist,2017-05-07 18:00:00,1004",
]


def _history(folder):
    os.makedirs(folder)
    with open(os.path.join(folder, "st-1.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(HISTORY) + "\n")


def _report(folder):
    (name,) = [f for f in os.listdir(folder) if f.startswith("part-")]
    with open(os.path.join(folder, name), encoding="utf-8") as fh:
        return fh.read()


def test_reports_from_text_files(spark, scratch):
    history = os.path.join(scratch, "history")
    _history(history)
    hourly, weather = os.path.join(scratch, "hourly"), os.path.join(scratch, "weather")
    assert main(["hourly-report", history, hourly]) == 0
    assert _report(hourly) == (
        "18\t1502\n19\t640\nPEAK_HOUR\t18  (avg = 1502 vehicles/hour)\nLOWEST_HOUR\t19  (avg = 640 vehicles/hour)\n"
    )
    assert main(["weather-report", history, weather]) == 0
    assert _report(weather).startswith("Mist\t1502\nSquall\t640\nHIGHEST_WEATHER\tMist")
    with pytest.raises(Exception):
        main(["hourly-report", history, hourly])


def test_an_existing_report_is_replaced_on_request(spark, scratch):
    history, output = os.path.join(scratch, "history"), os.path.join(scratch, "report")
    _history(history)
    assert main(["weather-report", history, output]) == 0
    old = _report(output)
    assert main(["hourly-report", history, output, "--overwrite"]) == 0
    assert _report(output).startswith("18\t1502\n19\t640\n")
    # Nothing is lost: the old report has another name now.
    (kept,) = [f for f in os.listdir(scratch) if f.startswith("report.replaced-")]
    assert _report(os.path.join(scratch, kept)) == old
    # There need not be a report before.
    assert main(["profiles", history, os.path.join(scratch, "h"), os.path.join(scratch, "w"), "--overwrite"]) == 0
    assert _report(os.path.join(scratch, "h")) == _report(output)


def test_profiles_and_backfill(spark, scratch, capsys):
    history = os.path.join(scratch, "history")
    _history(history)
    out = [os.path.join(scratch, "h"), os.path.join(scratch, "w")]
    assert main(["profiles", history, *out]) == 0
    assert _report(out[0]).startswith("18\t1502\n")
    assert main(["backfill", history, os.path.join(scratch, "feed")]) == 0
    assert "records sent: 3" in capsys.readouterr().out
