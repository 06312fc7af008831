"""Column builders for the behavioural risk scores.

The same builders serve the batch feature table, the event stream and the
drift jobs, so batch and stream can never disagree. Builders never look at
whether a frame is streaming.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_NAMES = [
    "session_velocity_score",
    "device_reuse_score",
    "address_stability_score",
    "identity_consistency_score",
    "geographic_risk_score",
    "financial_risk_score",
]
COMPOSITE = "risk_anomaly_score"
SCORES_AND_COMPOSITE = SCORE_NAMES + [COMPOSITE]

# Composite weights of the six scores; stability and identity count inverted.
COMPOSITE_WEIGHTS = {
    "session_velocity_score": 0.25,
    "device_reuse_score": 0.20,
    "address_stability_score": 0.15,
    "identity_consistency_score": 0.15,
    "geographic_risk_score": 0.10,
    "financial_risk_score": 0.15,
}
INVERTED = {"address_stability_score", "identity_consistency_score"}

# Fixed (lo, hi) ranges used for single-event scoring on the stream.
EVENT_RANGES = {
    "session_velocity_score": (1000.0, 12000.0),
    "device_reuse_score": (-1.0, 2.0),
    "address_stability_score": (0.0, 400.0),
    "identity_consistency_score": (0.0, 3.0),
    "geographic_risk_score": (0.0, 2.0),
    "financial_risk_score": (50.0, 20000.0),
}

# The five columns that use -1 as a missing-value code.
SENTINEL_COLUMNS = [
    "prev_address_months_count",
    "current_address_months_count",
    "bank_months_count",
    "session_length_in_minutes",
    "device_distinct_emails_8w",
]


def clean_number(c: Column | str) -> Column:
    """Double with NaN read as null."""
    col = F.col(c) if isinstance(c, str) else c
    d = col.cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(clean_number(c), F.lit(0.0))


def income_divisor(c: Column | str) -> Column:
    """Income as a divisor: 0, null or NaN read as 1."""
    inc = clean_number(c)
    return F.when(inc.isNull() | (inc == 0), F.lit(1.0)).otherwise(inc)


def raw_terms(cols: dict[str, Column] | None = None) -> dict[str, Column]:
    """The six raw behavioural terms before scaling, keyed by score name.

    ``cols`` may map source field names to columns (for example fields of a
    parsed event); by default the frame's columns of the same names are used.
    """
    def c(name: str) -> Column:
        return (cols or {}).get(name, F.col(name))

    source_risky = F.coalesce((c("source") == F.lit("TELEAPP")).cast("double"), F.lit(0.0))
    return {
        "session_velocity_score": 0.5 * zero_if_null(c("velocity_6h"))
        + 0.3 * zero_if_null(c("velocity_24h")) + 0.2 * zero_if_null(c("velocity_4w")),
        "device_reuse_score": zero_if_null(c("device_distinct_emails_8w"))
        + 5 * zero_if_null(c("device_fraud_count")),
        "address_stability_score": F.greatest(zero_if_null(c("current_address_months_count")), F.lit(0.0)),
        "identity_consistency_score": zero_if_null(c("name_email_similarity"))
        + zero_if_null(c("phone_home_valid")) + zero_if_null(c("phone_mobile_valid")),
        "geographic_risk_score": zero_if_null(c("foreign_request")) + source_risky,
        "financial_risk_score": zero_if_null(c("credit_risk_score"))
        + zero_if_null(c("proposed_credit_limit")) / income_divisor(c("income")),
    }


def min_max(x: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo); 0 when the range is empty."""
    return F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def clip01(x: Column) -> Column:
    """Clamp to [0, 1]; null stays null."""
    return F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))


def bounded_score(x: Column, lo: float, hi: float) -> Column:
    """Fixed-range score clamped to [0, 1]; an empty range gives 0."""
    if hi == lo:
        return F.lit(0.0)
    return clip01((x - F.lit(lo)) / F.lit(hi - lo))


def composite(cols: dict[str, Column] | None = None) -> Column:
    """Weighted composite of the six scores."""
    total = None
    for name, weight in COMPOSITE_WEIGHTS.items():
        col = (cols or {}).get(name, F.col(name))
        term = F.lit(weight) * ((F.lit(1.0) - col) if name in INVERTED else col)
        total = term if total is None else total + term
    return total


def biometric_risk(face: Column, liveness: Column, ocr_confidence: Column, name_similarity: Column) -> Column:
    """Event biometric risk in [0, 1], rounded to 4 decimals."""
    risk = (0.35 * (1 - clip01(face)) + 0.35 * (1 - clip01(liveness))
            + 0.15 * (1 - clip01(ocr_confidence / 100.0)) + 0.15 * (1 - clip01(name_similarity)))
    return F.round(risk, 4)


def component_risk(liveness: Column, face: Column, ocr: Column) -> Column:
    """Composite of synthetic component scores, OCR on [0, 1]."""
    return 0.40 * (1 - liveness) + 0.35 * (1 - face) + 0.25 * (1 - ocr)
