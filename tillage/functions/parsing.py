"""Column builders that type raw text the way the silver layer needs it.

All of them are built-in expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A farmer key is one or more ASCII digits once outer spaces are removed.
KEY_PATTERN = r"^[0-9]+\z"
# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_key(raw: Column | str) -> Column:
    """True when ``parse_key`` reads the raw key: ASCII digits that fit a BIGINT."""
    return parse_key(raw).isNotNull()


def parse_key(raw: Column | str) -> Column:
    """Integer value of a valid raw key (leading zeros ignored), else null."""
    text = F.trim(_as_col(raw))
    return F.when(text.rlike(KEY_PATTERN), text.try_cast("bigint"))


def parse_number(raw: Column | str) -> Column:
    """DOUBLE value of a plain decimal number, else null; never NaN or infinite."""
    text = F.trim(_as_col(raw))
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)
