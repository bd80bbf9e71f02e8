"""Column expressions shared by the reports.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last squad slot that starts; slots after it are the bench.
STARTING_SLOTS = 11


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Unrounded ``a / b`` as a double; null when ``b`` is 0 or either side is null."""
    return F.try_divide(col_of(numerator).cast("double"), col_of(denominator).cast("double"))


def rounded_share(part: str | Column, whole: str | Column, digits: int = 2) -> Column:
    """``part / whole`` (pass the whole, not the rest), 0 when undefined, rounded
    half to even on the binary value.

    The value is scaled by ``10**digits`` and rounded with ``rint`` (round half
    to even on the double itself), so 1/8 gives 0.12 and 23/40 gives 0.57.
    Spark's ``round`` and ``bround`` work on the decimal expansion and differ.
    """
    scale = float(10**digits)
    share = F.coalesce(ratio(part, whole), F.lit(0.0))
    return F.rint(share * F.lit(scale)) / F.lit(scale)


def truncate_to_int(c: str | Column) -> Column:
    """Truncate toward zero to an integer."""
    return col_of(c).cast("int")


def is_starter(position: str | Column = "position") -> Column:
    """True for squad slots 1-11, false for the bench or a missing slot."""
    return F.coalesce(col_of(position) <= F.lit(STARTING_SLOTS), F.lit(False))


def bench_label(started: str | Column = "started") -> Column:
    """'Sub' for a benched pick, null for a starter or an unowned row."""
    return F.when(col_of(started) == F.lit(False), F.lit("Sub"))


def utc_day(ts: str | Column) -> Column:
    """Days since 1970-01-01 of a timestamp, in UTC whatever the session zone."""
    return F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("long")


def iso_instant(text: str | Column) -> Column:
    """Parse ISO-8601 text such as ``2027-02-01T04:28:02.071429Z`` to a timestamp."""
    t = col_of(text)
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
    )
