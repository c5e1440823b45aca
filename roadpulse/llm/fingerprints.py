"""Document fingerprints: the smallest hashes of a text's word sequences.

A fingerprint keeps the ``size`` smallest distinct hashes. These are a fair sample of all
sequences of the text, and of two texts together when two fingerprints are merged. So
fingerprints alone tell how alike two texts are, how much of one the other holds, and how
many different sequences a text has. With fewer than ``size`` sequences all is exact.

Everything here is a column expression; no rows move.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE = 256
WORDS = 5
HASHES = 2.0**64


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _least(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(hashes), 1, size)


def fingerprint(text: Column, size: int = SIZE, words: int = WORDS) -> Column:
    """The fingerprint of ``text`` as a sorted ``array<long>``.

    Words are what stands between white space; case counts. Fewer than ``words`` words are
    one sequence. A text that is null, empty or all white space has an empty fingerprint.
    """
    found = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda word: word != "")
    # A word's hash is taken once, not once in every sequence.
    hashes = F.transform(found, lambda word: F.xxhash64(word))

    def sequences(h: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(h) - (words - 1), F.lit(1)))
        return F.when(F.size(h) == 0, F.array().cast("array<long>")).otherwise(
            F.array_distinct(F.transform(starts, lambda start: F.xxhash64(F.slice(h, start, words))))
        )

    return _least(_bound(hashes, sequences), size)


def merged(one: Column, other: Column, size: int = SIZE) -> Column:
    """The fingerprint of two parts together, from theirs."""
    return _least(F.array_union(one, other), size)


def distinct_sequences(sketch: Column, size: int = SIZE) -> Column:
    """About how many different word sequences the text has; exact below ``size``."""
    # The last of the smallest hashes tells how densely they lie.
    share = (F.element_at(sketch, -1).cast("double") + HASHES / 2) / HASHES
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / share)


def resemblance(one: Column, other: Column, size: int = SIZE) -> Column:
    """The share of both texts' sequences that they have in common, from 0 to 1.

    Two texts without words are alike (1.0).
    """

    def share(both: Column) -> Column:
        common = F.size(F.array_intersect(both, F.array_intersect(one, other)))
        return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))

    return _bound(merged(one, other, size), share)


def containment(one: Column, other: Column, size: int = SIZE) -> Column:
    """About which share of ``one``'s sequences ``other`` has too, from 0 to 1.

    A text without words is held by every other (1.0).
    """
    common = resemblance(one, other, size) * distinct_sequences(merged(one, other, size), size)
    return F.when(F.size(one) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_sequences(one, size)))


def as_text(sketch: Column) -> Column:
    """The fingerprint as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), "")
