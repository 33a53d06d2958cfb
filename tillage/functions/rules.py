"""Decision, tier and rejection rules as column expressions (no Python per row)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillage import settings


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status(prediction: Column | str, valid: Column | str | None = None) -> Column:
    """'Approved' for class 1, 'Rejected' for any other class, 'Error' for invalid rows."""
    pred = _as_col(prediction)
    decided = F.when(pred == 1, F.lit("Approved")).otherwise(F.lit("Rejected"))
    if valid is None:
        return decided
    return F.when(F.coalesce(_as_col(valid), F.lit(False)), decided).otherwise(F.lit("Error"))


def confidence(
    prediction: Column | str,
    p_reject: Column | str,
    p_approve: Column | str,
    valid: Column | str | None = None,
) -> Column:
    """Probability of the chosen class; 0.0 for invalid rows."""
    pred = _as_col(prediction)
    chosen = F.when(pred == 1, _as_col(p_approve)).otherwise(_as_col(p_reject)).cast("double")
    if valid is None:
        return chosen
    return F.when(F.coalesce(_as_col(valid), F.lit(False)), chosen).otherwise(F.lit(0.0))


def tier(
    status_col: Column | str = "status",
    confidence_col: Column | str = "confidence",
    strong_above: float = settings.STRONG_CONFIDENCE,
) -> Column:
    """STRONG, CONDITIONAL or REJECTION_LIKELY; null for Error rows."""
    s = _as_col(status_col)
    c = _as_col(confidence_col)
    return (
        F.when((s == "Approved") & (c > strong_above), F.lit("STRONG"))
        .when(s == "Approved", F.lit("CONDITIONAL"))
        .when(s == "Rejected", F.lit("REJECTION_LIKELY"))
    )


def credit_band(
    tier_col: Column | str = "tier",
    score: Column | str = "cibil_score",
    excellent_above: int = settings.EXCELLENT_SCORE,
) -> Column:
    """For strong approvals: 'excellent' above the threshold, else 'good'; otherwise null."""
    return F.when(
        _as_col(tier_col) == "STRONG",
        F.when(_as_col(score) > excellent_above, F.lit("excellent")).otherwise(F.lit("good")),
    )


def rejection_reasons(
    ratio_col: Column | str = "ratio",
    score: Column | str = "cibil_score",
    income: Column | str = "income_annum",
    min_score: int = settings.MIN_CREDIT_SCORE,
    max_ratio: float = settings.MAX_LOAN_TO_INCOME,
    min_income: int = settings.MIN_INCOME,
) -> Column:
    """Codes of the fired rules in rule order, or the generic reason when none fires."""
    fired = [
        (_as_col(score) < min_score, "LOW_CREDIT_SCORE"),
        (_as_col(ratio_col) > max_ratio, "HIGH_LOAN_TO_INCOME"),
        (_as_col(income) < min_income, "LOW_INCOME"),
    ]
    return _for_those_true(fired, lambda codes: codes or [settings.GENERIC_REASON])


def _for_those_true(choices: Sequence[tuple[Column, str]], texts: Callable[[list[str]], Sequence[str]]) -> Column:
    """``texts`` of the choices whose condition is true, as an array.

    There are few rules, so the array of every combination is made beforehand and a row only
    picks one. Making it anew for each row takes many times as long.
    """
    combinations = [
        texts([name for i, (_, name) in enumerate(choices) if number >> i & 1]) for number in range(2 ** len(choices))
    ]
    picked = sum((F.when(condition, 2**i).otherwise(0) for i, (condition, _) in enumerate(choices)), F.lit(0))
    return F.get(F.array(*[F.array(*map(F.lit, found)) for found in combinations]), picked)


def recommendations(reasons_col: Column | str = "reasons") -> Column:
    """Numbered actions, one per fired rule (at most three), or the three generic ones."""
    given = [(F.array_contains(_as_col(reasons_col), code), action) for code, action in settings.RULE_ACTIONS.items()]

    def numbered(actions: list[str]) -> list[str]:
        listed = actions[: settings.MAX_ACTIONS] or settings.GENERIC_ACTIONS
        return [f"{i}. {action}" for i, action in enumerate(listed, 1)]

    return _for_those_true(given, numbered)


def reason_lines(
    reasons_col: Column | str = "reasons",
    score: Column | str = "cibil_score",
    ratio_text: Column | str = "ratio_text",
) -> Column:
    """One bulleted line per reason: what was found, then what the rule asks for."""
    found = {
        "LOW_CREDIT_SCORE": F.concat(
            F.lit("credit score "), _as_col(score).cast("string"),
            F.lit(f", where {settings.MIN_CREDIT_SCORE} is the least"),
        ),
        "HIGH_LOAN_TO_INCOME": F.concat(
            F.lit("a loan of "), _as_col(ratio_text),
            F.lit(f" a year's income, where {settings.MAX_LOAN_TO_INCOME}x is the most"),
        ),
        "LOW_INCOME": F.lit(f"less than {settings.MIN_INCOME:,} rupees earned in a year"),
        settings.GENERIC_REASON: F.lit("no rule broken, yet the figures as a whole look unsafe"),
    }

    reasons = _as_col(reasons_col)
    lines = [F.when(F.array_contains(reasons, code), F.concat(F.lit("* "), text)) for code, text in found.items()]
    return F.concat_ws("\n", *lines)


def explanation(
    tier_col: Column | str = "tier",
    confidence_text: Column | str = "confidence_text",
    score: Column | str = "cibil_score",
    band: Column | str = "band",
    ratio_text: Column | str = "ratio_text",
    income_text: Column | str = "income_text",
    reasons_col: Column | str = "reasons",
    actions_text: Column | str = "actions_text",
) -> Column:
    """Rule-based explanation for the row's tier; null for Error rows (null tier)."""
    tier_, ratio_ = _as_col(tier_col), _as_col(ratio_text)
    score_ = _as_col(score).cast("string")
    bodies = {
        "STRONG": F.concat(
            F.lit("With "), _as_col(income_text), F.lit(" a year, the applicant borrows "), ratio_,
            F.lit(" of it. Past credit scores "), score_, F.lit(", which is "), _as_col(band), F.lit("."),
        ),
        "CONDITIONAL": F.concat(
            F.lit("Borrowing "), ratio_, F.lit(" a year's income on a score of "), score_,
            F.lit(" passes, though not by much: ask for more documents or a co-signer."),
        ),
        "REJECTION_LIKELY": F.concat(
            reason_lines(reasons_col, score, ratio_text), F.lit("\nBefore applying again:\n"), _as_col(actions_text)
        ),
    }
    body = F.coalesce(*[F.when(tier_ == name, text) for name, text in bodies.items()])
    return F.concat(tier_, F.lit(" at "), _as_col(confidence_text), F.lit(" confidence\n"), body)
