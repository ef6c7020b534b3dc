"""Scalar column expressions: ratios, classifiers and renderings shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from audience_engine.rules import ScoreRules, ValidationRules

PROB = "predicted_conversion_probability"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def size_ratio(today, avg) -> Column:
    """today / avg, NULL when avg is NULL or 0 (a safe division)."""
    return F.try_divide(_col(today).cast("double"), _col(avg))


def size_zscore(today, avg, stddev) -> Column:
    """(today - avg) / stddev, NULL when stddev is NULL or 0."""
    return F.try_divide(_col(today).cast("double") - _col(avg), _col(stddev))


def anomaly_status(ratio="ratio", z="z_score", rules: ValidationRules = ValidationRules()) -> Column:
    """First match wins: ratio above the maximum, then absolute z-score above it, else OK.

    A NULL comparison is false, so a day without history is OK.
    """
    return (
        F.when(_col(ratio) > F.lit(rules.max_ratio), F.lit("ANOMALY_RATIO"))
        .when(F.abs(_col(z)) > F.lit(rules.max_abs_z), F.lit("ANOMALY_ZSCORE"))
        .otherwise(F.lit("OK"))
    )


def score_bucket(p=PROB, rules: ScoreRules = ScoreRules()) -> Column:
    """HIGH from ``high``, MEDIUM from ``medium``, else LOW; a NULL probability is LOW."""
    c = _col(p)
    return F.when(c >= F.lit(rules.high), F.lit("HIGH")).when(c >= F.lit(rules.medium), F.lit("MEDIUM")).otherwise(F.lit("LOW"))


def delivery_outcome(status_code="status_code", attempts="attempts") -> Column:
    """Outcome of a ledger row from its last status: 200 SENT, 429 RATE_LIMITED, no call CIRCUIT_OPEN,
    calls without an answer ERROR, anything else FAILED."""
    s = _col(status_code)
    return (
        F.when(s == F.lit(200), F.lit("SENT"))
        .when(s == F.lit(429), F.lit("RATE_LIMITED"))
        .when(s.isNull() & (_col(attempts) == F.lit(0)), F.lit("CIRCUIT_OPEN"))
        .when(s.isNull(), F.lit("ERROR"))
        .otherwise(F.lit("FAILED"))
    )


def two_decimals_or_na(c) -> Column:
    """A number with 2 decimals, or ``n/a`` for NULL."""
    x = _col(c)
    return F.when(x.isNull(), F.lit("n/a")).otherwise(F.format_string("%.2f", x.cast("double")))


def anomaly_message(total_today="total_today", avg="avg", ratio="ratio", z="z_score", status="status") -> Column:
    """The failure text of a blocked day: its statistics with 2 decimals (``n/a`` for NULL) and its status."""
    return F.concat(
        F.lit("The audience is out of its usual range ("),
        _col(status),
        F.lit("): "),
        two_decimals_or_na(total_today),
        F.lit(" renters against a mean of "),
        two_decimals_or_na(avg),
        F.lit(", "),
        two_decimals_or_na(ratio),
        F.lit(" times as many and "),
        two_decimals_or_na(z),
        F.lit(" standard deviations away"),
    )


def six_decimals(c) -> Column:
    """A number as text with 6 decimals, as the run log keeps elapsed seconds."""
    return _col(c).cast("decimal(20,6)").cast("string")


def summary_json(numbers: tuple[str, ...] = ("total_sent", "total_failed", "total_skipped"), seconds: str = "elapsed_seconds") -> Column:
    """A run summary as a JSON object with a line for each member: whole numbers, and seconds as text with 6 decimals."""
    members = [F.concat(F.lit(f'  "{c}": '), F.coalesce(F.col(c).cast("string"), F.lit("null"))) for c in numbers]
    members.append(F.concat(F.lit(f'  "{seconds}": "'), six_decimals(seconds), F.lit('"')))
    return F.concat(F.lit("{\n"), F.concat_ws(",\n", *members), F.lit("\n}"))
