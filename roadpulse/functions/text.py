"""Column expressions for cutting and converting raw sensor text.

Sensor lines are plain comma-separated text with no quoting. Every parser in the
library cuts, trims and converts fields with the expressions below, so all of
them stay inside Spark's generated code: no Python runs per row.
"""

from __future__ import annotations

import unicodedata

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Readings with a volume strictly above this many vehicles per hour are congestion.
CONGESTION_THRESHOLD = 6000

# strip() removes leading and trailing code points U+0000 to U+0020 (spaces,
# tabs, CR, other control characters). A no-break space (U+00A0) is kept.
STRIP_CHARACTERS = "".join(chr(code) for code in range(0x21))


def _non_ascii_decimal_digits() -> tuple[str, str]:
    """All non-ASCII Unicode decimal digits (category Nd) and their ASCII values.

    Volumes may be typed with any decimal digits, e.g. full-width ones from an
    East Asian keyboard; they count by their value.
    """
    digits = []
    values = []
    for code in range(0x80, 0x110000):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            digits.append(ch)
            values.append(str(unicodedata.decimal(ch)))
    return "".join(digits), "".join(values)


NON_ASCII_DIGITS, NON_ASCII_DIGIT_VALUES = _non_ascii_decimal_digits()

# An integer is an optional sign, then decimal digits only; \A and \z anchor the
# whole value (Java's $ would also match before a final line break).
ASCII_INTEGER = r"\A[+-]?[0-9]+\z"
UNICODE_INTEGER = r"\A[+-]?\p{Nd}+\z"
TWO_DIGITS = r"\A\p{Nd}{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.btrim(_col(c), F.lit(STRIP_CHARACTERS))


def fields(line: Column | str) -> Column:
    """Cut a line at every comma, keeping empty pieces (no quoting)."""
    return F.split(_col(line), ",", -1)


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (from 0) of a cut line, or null when the line is shorter."""
    return F.get(parts, index)


def to_int(c: Column | str) -> Column:
    """Parse a 32-bit signed integer, or null.

    Accepts an optional ``+`` or ``-`` and then decimal digits only, with no
    surrounding spaces. Non-ASCII decimal digits count by their value. Values
    outside the signed 32-bit range give null.
    """
    c = _col(c)
    return F.when(c.rlike(ASCII_INTEGER), c.try_cast("int")).when(
        c.rlike(UNICODE_INTEGER),
        F.translate(c, NON_ASCII_DIGITS, NON_ASCII_DIGIT_VALUES).try_cast("int"),
    )


def java_field_count(text: Column | str) -> Column:
    """Number of comma-separated fields once trailing empty fields are dropped.

    ``'t,Rain,'`` has 2 fields and ``',,,'`` has none.
    """
    trimmed = F.regexp_replace(_col(text), r",+\z", "")
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(fields(trimmed)))


def is_two_digits(c: Column | str) -> Column:
    """True when the text is exactly two decimal digits."""
    return _col(c).rlike(TWO_DIGITS)


def hour_of(date_time: Column | str) -> Column:
    """Hour-of-day key: characters 12 and 13 (from 1) of the time text, or null.

    The time text is never parsed as a date; a value shorter than 13 characters
    or without two digits in that place has no hour.
    """
    dt = _col(date_time)
    hour = F.substring(dt, 12, 2)
    return F.when((F.length(dt) >= 13) & is_two_digits(hour), hour)


def truncating_div(numerator: str, denominator: str) -> Column:
    """64-bit integer division of two named columns, rounding toward zero.

    ``-7 div 2`` is ``-3``; ``floor`` would give ``-4``. Exact for all 64-bit
    sums, unlike division through doubles.
    """
    return F.expr(f"cast(`{numerator}` div `{denominator}` as bigint)")


def parse_rows(
    df: DataFrame,
    keep: tuple[str, ...],
    values: dict[str, Column],
    valid: Callable[[Column], Column],
) -> DataFrame:
    """Parse each row once and keep only the rows whose parse succeeded.

    ``values`` are computed together in one projection as a struct; ``valid``
    receives that struct and says whether the row is kept. Rows are kept by a
    generator that emits the struct zero or one time. A plain filter on the
    parsed columns would be pushed below the projection by the optimizer,
    evaluating every parse twice and ahead of any repartitioning.
    """
    parsed = df.select(*keep, F.struct(*[v.alias(k) for k, v in values.items()]).alias("_parsed"))
    row = F.col("_parsed")
    return parsed.select(*keep, F.inline(F.when(valid(row), F.array(row))))
