"""Column expressions shared by the jobs.

All helpers return plain ``Column`` expressions built from Spark's own
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from leasekit.functions import patterns as P


def per_jvm(builder):
    """Build a fixed column expression once per JVM and reuse it.

    Column expressions are immutable and unresolved, so one built object
    serves every DataFrame; building the larger ones (page classification,
    report parsing) takes hundreds of calls into the JVM.  Arguments must be
    hashable.
    """
    cache: dict = {}

    @functools.wraps(builder)
    def cached(*args):
        key = (id(SparkContext._jvm), args)
        if key not in cache:
            cache[key] = builder(*args)
        return cache[key]
    return cached


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """``''`` (what ``regexp_extract`` gives on a miss) becomes null."""
    return F.nullif(col(c), F.lit(""))


def strip_ws(c: Column | str) -> Column:
    """Trim white space on both ends, tabs and line breaks included."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def strip_zeros(c: Column | str) -> Column:
    """Drop leading zeros of a lease number; all zeros gives ``'0'``; null stays null."""
    stripped = F.regexp_replace(col(c), "^0+", "")
    return F.when(col(c).isNull(), F.lit(None).cast("string")).when(stripped == "", F.lit("0")).otherwise(stripped)


def lease_key(district: Column | str, lease_number: Column | str) -> Column:
    """``district/number`` with the number's leading zeros removed, the state key of a lease."""
    return F.concat(col(district), F.lit("/"), strip_zeros(lease_number))


def pad_left(c: Column | str, width: int, fill: str = "0") -> Column:
    """Left-pad to ``width``; unlike ``lpad`` a longer value is never truncated."""
    c = col(c)
    return F.lpad(c, F.greatest(F.lit(width), F.length(c)), fill)


def pad_right(c: Column | str, width: int, fill: str = "0") -> Column:
    c = col(c)
    return F.rpad(c, F.greatest(F.lit(width), F.length(c)), fill)


def digits_only(c: Column | str) -> Column:
    return F.regexp_replace(col(c), r"\D", "")


def clean_cell(c: Column | str) -> Column:
    """A report cell as text: trimmed, commas removed."""
    return F.replace(strip_ws(c), F.lit(","), F.lit(""))


def is_numeric(c: Column | str) -> Column:
    """True when a cleaned cell parses as a number."""
    return col(c).rlike(P.NUMERIC)


def to_volume(c: Column | str) -> Column:
    """Cleaned cell to a volume: blank or text is 0.0."""
    c = col(c)
    return F.when(is_numeric(c), c.try_cast("double")).otherwise(F.lit(0.0))


def to_decimal(c: Column | str) -> Column:
    """A plain decimal number, else null."""
    c = col(c)
    return F.when(c.rlike(P.DECIMAL), c.try_cast("double"))


def month_index(name: Column | str) -> Column:
    """``Jan`` -> 1 ... ``Dec`` -> 12; any other text (other case included) -> null."""
    first, *others = enumerate(P.MONTH_NAMES, start=1)
    number = F.when(col(name) == first[1], first[0])
    for i, month in others:
        number = number.when(col(name) == month, i)
    return number


def month_bit(month: Column | str) -> Column:
    """Bit of a 1-based month in a 12-bit month set (bit 0 is January)."""
    return F.call_function("shiftleft", F.lit(1), (col(month) - 1).cast("int"))


def has_month(mask: Column | str, month: Column | str) -> Column:
    """True when a 1-based month's bit is set in a mask."""
    return F.getbit(col(mask), (col(month) - 1).cast("int")) == 1


def held_count(mask: Column | str) -> Column:
    """Months held in a mask; bits above December are ignored."""
    return F.bit_count(col(mask).bitwiseAND(F.lit(4095))).cast("int")


def month_label(period: Column | str) -> Column:
    """``Mon YYYY`` text of a first-of-month date."""
    return F.date_format(col(period), "MMM yyyy")
