"""Feed decoding, validation and encoding on hand-made dirty lines."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from roadpulse.operators import feed as fd

# Dirty feed lines made up for the test.
# Each case: line, decoded row, validation status, reason.
CASES = [
    ("\t t , Fog , 6001 ", ("t", "Fog", 6001), "valid", None),
    ("t,Fog,6000", ("t", "Fog", 6000), "valid", None),
    (" \t ", None, "skipped", None),
    ("#t,Rain,7000", ("#t", "Rain", 7000), "skipped", None),
    ("t,Rain", None, "rejected", "Expected 3 comma-separated fields, got 2 in: t,Rain"),
    ("t,Rain, ", None, "rejected", "Expected 3 comma-separated fields, got 2 in: t,Rain,"),
    (",,,", None, "rejected", "Expected 3 comma-separated fields, got 0 in: ,,,"),
    ("t,Rain,,x", None, "rejected", 'traffic_volume must be an integer, got: ""'),
    ("t,Rain,12.5", None, "rejected", 'traffic_volume must be an integer, got: "12.5"'),
    (",,5", ("", "", 5), "valid", None),
    ("t,Rain,5,extra", ("t", "Rain", 5), "valid", None),
    ("t,Clouds ,５", ("t", "Clouds ", 5), "valid", None),
    ("  ", None, "rejected", "Expected 3 comma-separated fields, got 1 in:   "),
]


def _lines(spark):
    rows = [("f", i + 1, case[0]) for i, case in enumerate(CASES)]
    return spark.createDataFrame(rows, "landing_file string, line_no bigint, line string")


def test_blank_filter_keeps_comments_and_no_break_spaces(spark):
    kept = {r["line_no"] for r in fd.drop_blank(_lines(spark)).collect()}
    assert kept == {i + 1 for i, c in enumerate(CASES) if c[0].strip(" \t\r") != ""}


def test_decoding(spark):
    got = {
        r["line_no"]: (r["date_time"], r["weather_main"], r["traffic_volume"])
        for r in fd.decode_feed(_lines(spark), keep=("line_no",)).collect()
    }
    assert got == {i + 1: c[1] for i, c in enumerate(CASES) if c[1] is not None}


def test_validation(spark):
    got = {r["line_no"]: (r["status"], r["reason"]) for r in fd.validate_feed(_lines(spark)).collect()}
    assert got == {i + 1: (c[2], c[3]) for i, c in enumerate(CASES)}


def test_console_forwards_trimmed_valid_lines(spark):
    rows = [(1, 1, None, "  t,Rain,5  "), (1, 2, None, "t;Rain;5"), (2, 1, None, "# note")]
    df = spark.createDataFrame(rows, "session_id bigint, entry_no int, typed_at timestamp, line string")
    got = {(r["session_id"], r["entry_no"]): (r["status"], r["sent_line"]) for r in fd.validate_console(df).collect()}
    assert got == {(1, 1): ("valid", "t,Rain,5"), (1, 2): ("rejected", None), (2, 1): ("skipped", None)}


def test_alerts_are_strictly_above_the_threshold(spark):
    decoded = fd.decode_feed(_lines(spark), keep=("line_no",))
    volumes = sorted(r["traffic_volume"] for r in fd.congestion_alerts(decoded, 6000).collect())
    assert volumes == [6001, 7000]


text = st.text(alphabet=st.characters(blacklist_characters=",", blacklist_categories=("Cs",)), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(text, text, st.integers(-(2**31), 2**31 - 1)), min_size=1, max_size=8))
def test_decoding_inverts_encoding(spark, rows):
    strip_set = "".join(chr(c) for c in range(0x21))
    clean = [(d.strip(strip_set), w.strip(strip_set), v) for d, w, v in rows]
    df = spark.createDataFrame(
        [(i, d, w, v) for i, (d, w, v) in enumerate(clean)],
        "line_no bigint, date_time string, weather_main string, traffic_volume int",
    )
    encoded = fd.encode_feed(df, keep=("line_no",))
    decoded = fd.decode_feed(encoded, keep=("line_no",))
    got = {r["line_no"]: (r["date_time"], r["weather_main"], r["traffic_volume"]) for r in decoded.collect()}
    # Every encoded line decodes: its volume field is never empty.
    assert got == dict(enumerate(clean))


def test_console_job_forwards_valid_lines_as_feed_rows(spark, scratch):
    import datetime as dt
    import os

    from roadpulse.plans.feed import console_validation_job
    from roadpulse.sources.tables import FEED_LINES

    t0 = dt.datetime(2026, 3, 2, 9, 0, 0)
    # Console entries made up for the test.
    rows = [(7, 2, t0, " t,Rain,6500 "), (7, 1, t0, "t,Clear,12"), (7, 3, t0, "t,Rain"), (8, 1, t0, "#x")]
    entries = spark.createDataFrame(rows, "session_id bigint, entry_no int, typed_at timestamp, line string")
    feed_out, errors_out = os.path.join(scratch, "feed"), os.path.join(scratch, "errors")
    checked = console_validation_job(entries, feed_out, errors_out)
    assert checked.count() == 4
    forwarded = spark.read.schema(FEED_LINES).parquet(feed_out)
    assert [(r["landing_file"], r["line_no"], r["line"]) for r in forwarded.orderBy("line_no").collect()] == [
        ("console/7", 1, "t,Clear,12"),
        ("console/7", 2, "t,Rain,6500"),
    ]
    errors = spark.read.parquet(errors_out).collect()
    assert [(e["entry_no"], e["reason"]) for e in errors] == [(3, "Expected 3 comma-separated fields, got 2 in: t,Rain")]
