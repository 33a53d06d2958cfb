"""Column builders over application rows: codes, labels, domains and key figures."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillage import settings


def _canonical(text: Column, hyphen_as_space: bool = False) -> Column:
    value = F.lower(F.trim(text))
    if hyphen_as_space:
        value = F.trim(F.translate(value, "-", " "))
    return value


def education_code(education: Column | str = "education") -> Column:
    """1 for Graduate (case and outer spaces ignored), 0 for anything else, null included."""
    text = F.col(education) if isinstance(education, str) else education
    return F.when(_canonical(text) == "graduate", F.lit(1)).otherwise(F.lit(0))


def self_employed_code(employment: Column | str = "employment") -> Column:
    """1 for Self Employed (case, outer spaces and hyphens ignored), else 0."""
    text = F.col(employment) if isinstance(employment, str) else employment
    return F.when(_canonical(text, True) == "self employed", F.lit(1)).otherwise(F.lit(0))


def education_label(code: Column | str = "education") -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c == 1, "Graduate").when(c == 0, "Not Graduate")


def employment_label(code: Column | str = "self_employed") -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c == 1, "Self Employed").when(c == 0, "Salaried")


def yes_no(code: Column | str = "self_employed") -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c == 1, "Yes").when(c == 0, "No")


def field_failures(
    ranges: Mapping[str, tuple[int, int]] = settings.FORM_RANGES,
    terms: tuple[int, ...] = settings.LOAN_TERMS,
) -> list[tuple[str, Column]]:
    """(field, fails) pairs in form order; a field fails when null or out of its domain."""
    checks = []
    for field in settings.FORM_FIELDS:
        c = F.col(field)
        if field == "education":
            ok = _canonical(c).isin(*settings.EDUCATION_VALUES)
        elif field == "employment":
            ok = _canonical(c, True).isin(*settings.EMPLOYMENT_VALUES)
        elif field == "loan_term":
            ok = c.isin(*terms)
        else:
            lo, hi = ranges[field]
            ok = c.between(lo, hi)
        checks.append((field, ~F.coalesce(ok, F.lit(False))))
    return checks


def violations(
    ranges: Mapping[str, tuple[int, int]] = settings.FORM_RANGES,
    terms: tuple[int, ...] = settings.LOAN_TERMS,
) -> Column:
    """Names of the failing form fields, in form order; empty when the row is valid."""
    failures = field_failures(ranges, terms)
    failing = F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in failures]))
    # Most rows are valid, and need no list to be put together.
    is_any = reduce(or_, [fails for _, fails in failures])
    return F.when(is_any, failing).otherwise(F.array().cast("array<string>"))


def loan_to_income(
    loan: Column | str = "loan_amount",
    income: Column | str = "income_annum",
    no_income: float = settings.NO_INCOME_RATIO,
) -> Column:
    """loan / income in double precision; ``no_income`` when income <= 0; null on a null input."""
    lo = F.col(loan) if isinstance(loan, str) else loan
    inc = F.col(income) if isinstance(income, str) else income
    ratio = lo.cast("double") / F.when(inc > 0, inc).cast("double")
    return F.when(lo.isNull() | inc.isNull(), F.lit(None).cast("double")).when(
        inc > 0, ratio
    ).otherwise(F.lit(float(no_income)))


ASSET_COLUMNS = (
    "residential_assets_value",
    "commercial_assets_value",
    "luxury_assets_value",
    "bank_asset_value",
)


def total_assets() -> Column:
    """Exact sum of the four asset values; null if any is null."""
    total = F.col(ASSET_COLUMNS[0]).cast("bigint")
    for name in ASSET_COLUMNS[1:]:
        total = total + F.col(name).cast("bigint")
    return total
