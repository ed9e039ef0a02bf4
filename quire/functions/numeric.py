"""Integer expressions that stay exact where Python integers would.

Results that can leave the ``bigint`` range use ``decimal(38,0)``, which holds
every product of two ``bigint`` values and every triangular number of one.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from quire.functions import col

EXACT = "decimal(38,0)"


def multiple_of(c: Column | str, k: int) -> Column:
    """True when the value is a multiple of ``k`` (negatives and 0 included)."""
    if k == 0:
        raise ValueError("k must be non-zero")
    return col(c) % F.lit(k) == F.lit(0)


def exact_square(c: Column | str) -> Column:
    """The square of a ``bigint`` as ``decimal(38,0)``, with no wrap-around."""
    d = col(c).cast(EXACT)
    return (d * d).cast(EXACT)


def range_sum(c: Column | str) -> Column:
    """1 + 2 + ... + n in closed form as ``decimal(38,0)``; 0 when n < 1.

    The even factor is halved first, so no intermediate leaves ``bigint`` and
    the final product fits ``decimal(38,0)`` for every ``bigint`` n.
    """
    n = col(c)
    half = F.shiftright(n, 1)  # n div 2 for n >= 1, exact in bigint
    even = half.cast(EXACT) * (n.cast(EXACT) + F.lit(1))
    odd = n.cast(EXACT) * (half + F.lit(1)).cast(EXACT)
    return (F.when(n.isNull(), F.lit(None))
            .when(n < 1, F.lit(0))
            .when(n % 2 == 0, even)
            .otherwise(odd)).cast(EXACT)


# A decimal integer: one optional minus sign, then ASCII digits, nothing else.
DECIMAL_DIGITS = r"^-?[0-9]+\z"


def parity_of_digits(c: Column | str) -> Column:
    """'even' or 'odd' for a decimal digit string of any length, else null.

    Only the last digit matters, so no numeric type limits the length.
    Malformed strings never fall into an 'odd' branch.
    """
    d = col(c)
    last = F.substring(d, -1, 1)
    return (F.when(d.rlike(DECIMAL_DIGITS) & last.isin("0", "2", "4", "6", "8"), F.lit("even"))
            .when(d.rlike(DECIMAL_DIGITS), F.lit("odd")))


def _seconds(start: Column | str, end: Column | str) -> Column:
    """Seconds with fractions; subtracts the wall-clock values, so no session time zone can shift them."""
    gap = col(end) - col(start)
    return (F.extract(F.lit("DAY"), gap) * 86400 + F.extract(F.lit("HOUR"), gap) * 3600
            + F.extract(F.lit("MINUTE"), gap) * 60 + F.extract(F.lit("SECOND"), gap))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from one zone-free timestamp to another, rounded down."""
    return F.floor(_seconds(start, end)).cast("bigint")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from one zone-free timestamp to another."""
    return (_seconds(start, end) * 1_000_000).cast("bigint")
