"""Trimming, field cutting and integer parsing on odd inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadpulse.functions.text import hour_of, java_field_count, strip, to_int


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("r")).first()["r"]


def test_strip_removes_control_characters_and_keeps_no_break_space(spark):
    assert _one(spark, strip, " \t Rain \r") == "Rain"
    assert _one(spark, strip, "\x00\x1fRain\x7f") == "Rain\x7f"
    assert _one(spark, strip, "Clouds ") == "Clouds "
    assert _one(spark, strip, "   ") == ""


def test_to_int_accepts_signs_and_any_decimal_digits(spark):
    assert _one(spark, to_int, "+8") == 8
    assert _one(spark, to_int, "-7") == -7
    assert _one(spark, to_int, "007") == 7
    assert _one(spark, to_int, "１２") == 12  # full-width digits
    assert _one(spark, to_int, "٣٤") == 34  # Arabic-Indic digits
    assert _one(spark, to_int, "2147483647") == 2147483647
    assert _one(spark, to_int, "-2147483648") == -2147483648


def test_to_int_rejects_everything_else(spark):
    for text in [" 12", "12 ", "12\r", "12.5", "NaN", "n/a", "", "+", "1e3", "0x10", "2147483648", "99999999999999999999"]:
        assert _one(spark, to_int, text) is None, text


def test_field_count_drops_trailing_empty_fields(spark):
    assert _one(spark, java_field_count, "t,Rain,") == 2
    assert _one(spark, java_field_count, ",,,") == 0
    assert _one(spark, java_field_count, ",,5") == 3
    assert _one(spark, java_field_count, "a,,b,,") == 3


def test_hour_needs_two_digits_at_positions_12_and_13(spark):
    assert _one(spark, hour_of, "2014-03-05 08:00:00") == "08"
    assert _one(spark, hour_of, "2014-03-05 25:00:00") == "25"
    assert _one(spark, hour_of, "2014-03-05 8:00:00") is None
    assert _one(spark, hour_of, "2014-03-05") is None
    assert _one(spark, hour_of, "2014-03-05T08:00:00") == "08"
