"""Score selection, buckets and freshness on hand-made score rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from audience_engine.operators import scoring as SC
from audience_engine.sources.schemas import RECIPIENT, RENTER_SEND_SCORES

UTC = dt.timezone.utc
T = dt.datetime(2026, 3, 2, 5, 0, tzinfo=UTC)
H = dt.timedelta(hours=1)


def test_buckets_at_the_thresholds_and_without_a_recent_score(spark):
    scores = spark.createDataFrame(
        [
            ("high", 0.7, "v1", T - H),
            ("medium", 0.4, "v1", T - H),
            ("low", 0.39, "v1", T - H),
            ("stale", 0.9, "v1", T - dt.timedelta(days=8)),
            ("nullp", None, "v1", T - H),
        ],
        RENTER_SEND_SCORES,
    )
    audience = spark.createDataFrame(
        [(r, None, "+1", dt.datetime(2025, 1, 1), 3, 30) for r in ["high", "medium", "low", "stale", "nullp", "none", "none"]],
        RECIPIENT,
    )
    rows = SC.scored_audience(audience, SC.latest_score(scores, T)).collect()
    got = sorted((r.renter_id, r.score_bucket, r.predicted_conversion_probability) for r in rows)
    assert got == [
        ("high", "HIGH", 0.7),
        ("low", "LOW", 0.39),
        ("medium", "MEDIUM", 0.4),
        ("none", "LOW", None),
        ("none", "LOW", None),
        ("nullp", "LOW", None),
        ("stale", "LOW", None),
    ]


def test_ties_go_to_higher_probability_then_greater_version(spark):
    at = T - 2 * H
    scores = spark.createDataFrame(
        [
            ("a", 0.2, "v9", at),
            ("a", 0.5, "v1", at),
            ("a", None, "v99", at),
            ("b", 0.5, "v1", at),
            ("b", 0.5, "v2", at),
            ("b", 0.9, "v3", at - H),
            ("c", 0.1, "v1", T + 2 * H),
        ],
        RENTER_SEND_SCORES,
    )
    got = {r.renter_id: (r.predicted_conversion_probability, r.model_version) for r in SC.latest_score(scores, T).collect()}
    assert got == {"a": (0.5, "v1"), "b": (0.5, "v2"), "c": (0.1, "v1")}


def test_freshness_needs_the_run_date_and_six_hours(spark):
    scores = spark.createDataFrame(
        [
            ("yesterday", 0.5, "v1", dt.datetime(2026, 3, 1, 23, 30, tzinfo=UTC)),
            ("today", 0.5, "v1", dt.datetime(2026, 3, 2, 1, 0, tzinfo=UTC)),
            ("later", 0.5, "v1", dt.datetime(2026, 3, 2, 7, 0, tzinfo=UTC)),
        ],
        RENTER_SEND_SCORES,
    )
    fresh = sorted(r.renter_id for r in SC.fresh_scores(scores, T.date(), T).collect())
    assert fresh == ["later", "today"]
    audience = spark.createDataFrame(
        [(r, None, "+1", dt.datetime(2025, 1, 1), 3, 30) for r in ["yesterday", "today", "other", "other"]], RECIPIENT
    )
    gate = SC.score_gate(audience, scores, T.date(), T, 0.5).collect()[0]
    assert (gate.fresh_rows, gate.total, gate.scored, gate.coverage, gate.passed) == (2, 4, 1, 0.25, False)
    empty = SC.score_gate(audience.limit(0), scores, T.date(), T, 0.5).collect()[0]
    assert (empty.total, empty.coverage, empty.passed) == (0, None, False)
