"""Distances between the two sides of a record pair, as column expressions.

``a`` and ``b`` are the two values compared. The capped forms are the matcher's features;
the ``*_within`` forms are the pair predicates of blocking rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feature caps and the value that stands for "one side missing".
EDIT_CAP, EDIT_MISSING = 20, 21
HAMMING_CAP, HAMMING_MISSING = 10, 11


def either_null(a: Column, b: Column) -> Column:
    return a.isNull() | b.isNull()


def hamming(a: Column, b: Column) -> Column:
    """Differing positions over the shorter length; 0 when either side is ''."""
    flags = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x != y)
    differing = F.size(F.filter(flags, lambda d: d))
    return F.when((F.length(a) == 0) | (F.length(b) == 0), F.lit(0)).otherwise(differing)


def edit_capped(a: Column, b: Column) -> Column:
    """Levenshtein distance capped at 20; 21 when either side is NULL."""
    d = F.levenshtein(a, b, EDIT_CAP)
    return (
        F.when(either_null(a, b), F.lit(EDIT_MISSING))
        .when(d < 0, F.lit(EDIT_CAP))
        .otherwise(d)
        .cast("double")
    )


def hamming_capped(a: Column, b: Column) -> Column:
    """Prefix Hamming distance capped at 10; 11 when either side is NULL."""
    return (
        F.when(either_null(a, b), F.lit(HAMMING_MISSING))
        .otherwise(F.least(hamming(a, b), F.lit(HAMMING_CAP)))
        .cast("double")
    )


def edit_within(a: Column, b: Column, k: int) -> Column:
    """lev(a, b) <= k; false when either side is NULL."""
    return F.coalesce(F.levenshtein(a, b, k) >= 0, F.lit(False))


def letters(value: Column) -> Column:
    """The characters of ``value`` as the bits of a number; some characters share a bit."""
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(c) % 64)
    return F.aggregate(F.split(value, ""), F.lit(0).cast("long"), lambda found, c: found.bitwiseOR(bit(c)))


def letters_within(a: Column, b: Column, k: int) -> Column:
    """Whether two values with these ``letters`` may be within ``k`` edits; NULL when either is.

    Every edit takes at most one character out of a value and brings at most one in. This takes far less
    time than an edit distance, and rules out most pairs.
    """
    only_a, only_b = a.bitwiseAND(F.bitwise_not(b)), b.bitwiseAND(F.bitwise_not(a))
    return (F.bit_count(only_a) <= k) & (F.bit_count(only_b) <= k)


def edit_within_or_missing(a: Column, b: Column, k: int) -> Column:
    """Either side NULL, or lev(a, b) <= k."""
    return either_null(a, b) | (F.levenshtein(a, b, k) >= 0)


def hamming_within_or_missing(a: Column, b: Column, k: int) -> Column:
    """Either side NULL, or the prefix Hamming distance is at most k."""
    return either_null(a, b) | (hamming(a, b) <= k)


def differs(a: Column, b: Column) -> Column:
    """Not equal, a NULL on either side counting as not equal."""
    return F.coalesce(a != b, F.lit(True))


def either_equals(a: Column, b: Column, value: str) -> Column:
    """1.0 when either side equals ``value``, else 0.0."""
    return (a.eqNullSafe(F.lit(value)) | b.eqNullSafe(F.lit(value))).cast("double")


def missing_either(a: Column, b: Column) -> Column:
    """1 when either side is NULL or exactly '', else 0."""
    return (either_null(a, b) | (a == F.lit("")) | (b == F.lit(""))).cast("int")


def jaccard(a: Column, b: Column, both_empty: float) -> Column:
    """|A ∩ B| / |A ∪ B| of two arrays; ``both_empty`` when the union is empty."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(both_empty)).otherwise(
        F.size(F.array_intersect(a, b)) / union
    ).cast("double")


def absolute_gap(x: Column, y: Column) -> Column:
    """|x - y| with NULL read as 0."""
    return F.abs(F.coalesce(x, F.lit(0)) - F.coalesce(y, F.lit(0))).cast("double")


def relative_gap(x: Column, y: Column) -> Column:
    """|x - y| (NULL read as 0) over x + y (NULL read as 1); 0/0 gives 0.0."""
    den = (F.coalesce(x, F.lit(1)) + F.coalesce(y, F.lit(1))).cast("double")
    return F.when(den == 0, F.lit(0.0)).otherwise(absolute_gap(x, y) / den)
