"""Display formats of the assessment screen, as JVM-side string expressions.

``format_number`` rounds half-to-even on the double's value like Python's
``format`` does; a decimal pattern such as ``'0.00'`` also avoids grouping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUPEE = "₹"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pattern(value: Column, pattern: str) -> Column:
    """``format_number`` with a decimal pattern (no grouping unless the pattern has it)."""
    return F.call_function("format_number", value, F.lit(pattern))


def money(value: Column | str) -> Column:
    """Rupee sign, then the integer with a comma every three digits: ``₹10,000,000``."""
    return F.concat(F.lit(RUPEE), F.format_number(_as_col(value).cast("bigint"), 0))


def ratio(value: Column | str) -> Column:
    """Two decimals, then ``x``, no thousands separator: ``2.00x``, ``1000.00x``."""
    return F.concat(_pattern(_as_col(value), "0.00"), F.lit("x"))


def percent(value: Column | str) -> Column:
    """Share as a percentage with one decimal: 0.95 gives ``95.0%``."""
    return F.concat(_pattern(_as_col(value) * 100.0, "0.0"), F.lit("%"))


def decimals(value: Column | str, places: int) -> Column:
    """Fixed number of decimals with no grouping, e.g. three places give ``0.720``."""
    number, least = _as_col(value), 10.0**-places
    # The pattern shows anything under the last place as zero, the upper half of it too.
    text = _pattern(number, "0." + "0" * places)
    return F.when((number >= least / 2) & (number < least), F.lit(f"{least:.{places}f}")).otherwise(text)


def title_label(name: Column | str) -> Column:
    """snake_case name as a label: underscores to spaces, each word capitalized, trimmed."""
    return F.trim(F.initcap(F.lower(F.regexp_replace(_as_col(name), "_", " "))))
