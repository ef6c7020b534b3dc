"""Jobs that put events in order: what was known at a send, and how renters got to a lease."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from audience_engine.functions.scalars import PROB
from audience_engine.operators.asof import latest_before
from audience_engine.operators.journeys import step_journeys
from audience_engine.operators.ledger_reports import BATCH_KEY, sent_renters
from audience_engine.plans.common import Tables
from audience_engine.rules import ScoreRules


def score_at_send(spark: SparkSession, tables_dir: str, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """Each sent renter with the newest score it had when its batch started, to judge the model by what was known then."""
    t = Tables(spark, tables_dir)
    within = dt.timedelta(days=rules.lookback_days)
    found = latest_before(sent_renters(t.ledger), t.scores, "renter_id", "started_at", "scored_at", [PROB, "model_version"], within)
    return found.select(*BATCH_KEY, "renter_id", "started_at", PROB, "model_version", "scored_at")


def search_to_lease_journeys(spark: SparkSession, tables_dir: str, days: int = 14) -> DataFrame:
    """Leases whose renter searched, applied and signed in this order within ``days`` days."""
    return step_journeys(Tables(spark, tables_dir).activity, within=dt.timedelta(days=days))


# For each send, the first of its renter's scores of the 7 days before the batch started.
SCORE_AT_SEND_SQL = """
WITH sends AS (
  SELECT DISTINCT campaign_id, run_date, run_id, lane, batch_no, r.renter_id AS renter_id, started_at
  FROM (SELECT * EXCLUDE (recipients), unnest(recipients) AS r FROM delivery_ledger WHERE outcome = 'SENT')
  WHERE r.renter_id IS NOT NULL
), known AS (
  SELECT s.*, c.predicted_conversion_probability, c.model_version, c.scored_at, row_number() OVER (
    PARTITION BY campaign_id, run_date, run_id, lane, batch_no, s.renter_id
    ORDER BY c.scored_at DESC NULLS LAST, c.predicted_conversion_probability DESC NULLS LAST, c.model_version DESC NULLS LAST) AS place
  FROM sends s LEFT JOIN renter_send_scores c
    ON c.renter_id = s.renter_id AND c.scored_at BETWEEN s.started_at - INTERVAL 168 HOURS AND s.started_at
)
SELECT * EXCLUDE (place) FROM known WHERE place = 1
"""

# For each lease, the latest application before it and the latest search before that.
SEARCH_TO_LEASE_JOURNEYS_SQL = """
WITH events AS (SELECT DISTINCT renter_id, event_type, event_timestamp AS t FROM renter_activity WHERE renter_id IS NOT NULL AND event_timestamp IS NOT NULL),
applied AS (
  SELECT l.renter_id, l.t AS signed_at, max(a.t) AS applied_at FROM events l JOIN events a ON a.renter_id = l.renter_id AND a.t < l.t
  WHERE l.event_type = 'lease_signed' AND a.event_type = 'application_start' GROUP BY ALL
), searched AS (
  SELECT a.*, max(s.t) AS searched_at FROM applied a JOIN events s ON s.renter_id = a.renter_id AND s.t < a.applied_at
  WHERE s.event_type = 'search' GROUP BY ALL
)
SELECT * FROM searched WHERE signed_at - searched_at <= INTERVAL 14 DAYS
"""
