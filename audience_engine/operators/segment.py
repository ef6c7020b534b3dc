"""Audience selection: who is dormant, churned, still searching and reachable.

The plan is aggregate-then-join. Searches are counted per renter first (a
partial aggregate on each map task, so a renter holding a large share of all
activity costs one row per task, not a hot shuffle key), and only then joined
to the profiles that already passed the row-level rules. Both joins key on
``renter_id``; the second reuses the partitioning of the first, so only the
suppression side shuffles again. Spark picks broadcast only when its own size
estimate is under the broadcast threshold; nothing forces it, because the
suppression list grows with the renter base.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.functions import predicates as P
from audience_engine.functions.time import days_since
from audience_engine.rules import SegmentRules

# Rule names in the order the funnel applies them.
RULE_STEPS = ["dormant", "churned", "searching", "has_phone", "sms_consent", "not_suppressed", "dnd_clear"]


def search_counts(activity: DataFrame, run_ts: dt.datetime, rules: SegmentRules = SegmentRules()) -> DataFrame:
    """Searches per renter among its events since ``T - lookback``.

    Every renter with at least one event in the window gets a row, 0 when
    none of them is a search; NULL renter ids form one row of their own.
    Repeated events count. Event types compare exactly.
    """
    window = activity.where(P.event_window(activity.columns, run_ts, rules.lookback_days, rules.bounded))
    return window.groupBy("renter_id").agg(
        F.count_if(F.col("event_type") == F.lit(rules.search_event)).alias("search_count")
    )


def searching_renters(activity: DataFrame, run_ts: dt.datetime, rules: SegmentRules = SegmentRules()) -> DataFrame:
    """Search counts of renters with at least one window search.

    Filtering on the event type before aggregating shrinks the shuffle to
    search rows only. Renters with no window search are absent rather than 0,
    which no rule with a positive minimum can tell apart.
    """
    searches = activity.where(
        P.event_window(activity.columns, run_ts, rules.lookback_days, rules.bounded)
        & (F.col("event_type") == F.lit(rules.search_event))
        & F.col("renter_id").isNotNull()
    )
    return searches.groupBy("renter_id").agg(F.count(F.lit(1)).alias("search_count"))


def _counts_for_rules(activity: DataFrame, run_ts: dt.datetime, rules: SegmentRules) -> DataFrame:
    if rules.min_searches >= 1:
        return searching_renters(activity, run_ts, rules)
    return search_counts(activity, run_ts, rules).where(F.col("renter_id").isNotNull())


def suppressed_ids(suppression: DataFrame) -> DataFrame:
    """Distinct listed renter ids; any row excludes, whatever its reason or date."""
    return suppression.where(F.col("renter_id").isNotNull()).select("renter_id").distinct()


def qualifying_profiles(
    profiles: DataFrame,
    activity: DataFrame,
    suppression: DataFrame,
    run_ts: dt.datetime,
    rules: SegmentRules = SegmentRules(),
) -> DataFrame:
    """Profile rows that meet every rule, with all profile columns and ``search_count``.

    A repeated profile row gives repeated output rows, as the stage expects.
    """
    eligible = profiles.where(
        P.dormant(run_ts, rules.dormant_days)
        & P.has_status(rules.status)
        & P.has_phone()
        & P.consents(rules.consent_column)
        & P.dnd_clear(run_ts)
    )
    counts = _counts_for_rules(activity, run_ts, rules).where(P.min_searches(rules.min_searches))
    return eligible.join(counts, "renter_id", "inner").join(suppressed_ids(suppression), "renter_id", "left_anti")


def project_audience(qualifying: DataFrame, run_date: dt.date) -> DataFrame:
    """The stage columns of qualifying profile rows, with ``days_since_login`` and ``run_date``."""
    return qualifying.select(
        "renter_id",
        "email",
        "phone",
        "last_login",
        F.col("search_count").cast("long").alias("search_count"),
        days_since(run_date, "last_login").alias("days_since_login"),
        F.lit(run_date).alias("run_date"),
    )


def audience_segment(
    profiles: DataFrame,
    activity: DataFrame,
    suppression: DataFrame,
    run_ts: dt.datetime,
    rules: SegmentRules = SegmentRules(),
) -> DataFrame:
    """The run's audience: one row per qualifying profile row, stage columns plus ``run_date``."""
    return project_audience(qualifying_profiles(profiles, activity, suppression, run_ts, rules), run_ts.date())


def rule_flags(
    profiles: DataFrame,
    activity: DataFrame,
    suppression: DataFrame,
    run_ts: dt.datetime,
    rules: SegmentRules = SegmentRules(),
) -> DataFrame:
    """Every profile row with ``search_count`` (NULL without window searches) and one
    never-NULL boolean column per rule, named as in ``RULE_STEPS``.

    Rows with a NULL renter id can match nothing, so they skip the joins and
    are added back; however many there are, they never pile into the one
    task that a NULL join key would hash to.
    """
    counts = _counts_for_rules(activity, run_ts, rules)
    listed = suppressed_ids(suppression).withColumn("listed", F.lit(True))
    keyed = profiles.where(F.col("renter_id").isNotNull())
    joined = keyed.join(counts, "renter_id", "left").join(listed, "renter_id", "left")
    unkeyed = profiles.where(F.col("renter_id").isNull()).select(
        "*", F.lit(None).cast("long").alias("search_count"), F.lit(None).cast("boolean").alias("listed")
    )
    joined = joined.unionByName(unkeyed)
    return joined.select(
        "*",
        P.never_null(P.dormant(run_ts, rules.dormant_days)).alias("dormant"),
        P.never_null(P.has_status(rules.status)).alias("churned"),
        P.never_null(P.min_searches(rules.min_searches)).alias("searching"),
        P.never_null(P.has_phone()).alias("has_phone"),
        P.never_null(P.consents(rules.consent_column)).alias("sms_consent_rule"),
        F.col("listed").isNull().alias("not_suppressed"),
        P.never_null(P.dnd_clear(run_ts)).alias("dnd_clear"),
    )


def _flag(step: str) -> F.Column:
    return F.col("sms_consent_rule") if step == "sms_consent" else F.col(step)


def audience_funnel(flags: DataFrame) -> DataFrame:
    """Profile rows left after each rule in turn, from all rows (step 0) to the audience (step 7).

    One pass over the flagged rows computes all eight counts; the result is
    then turned into one row per step.
    """
    aggs = [F.count(F.lit(1)).alias("s0")]
    passed = F.lit(True)
    for i, step in enumerate(RULE_STEPS, start=1):
        passed = passed & _flag(step)
        aggs.append(F.count_if(passed).alias(f"s{i}"))
    wide = flags.agg(*aggs)
    names = ["profiles"] + RULE_STEPS
    stacked = ", ".join(f"{i}, '{name}', s{i}" for i, name in enumerate(names))
    return wide.selectExpr(f"stack({len(names)}, {stacked}) as (step_no, step, remaining)").select(
        F.col("step_no").cast("int"), "step", F.col("remaining").cast("long")
    )


def sole_blocker_rules(flags: DataFrame) -> DataFrame:
    """Per rule: rows failing it, and rows failing it while passing the other six."""
    aggs = []
    for step in RULE_STEPS:
        others = F.lit(True)
        for other in RULE_STEPS:
            if other != step:
                others = others & _flag(other)
        aggs.append(F.count_if(~_flag(step)).alias(f"fail_{step}"))
        aggs.append(F.count_if(~_flag(step) & others).alias(f"sole_{step}"))
    wide = flags.agg(*aggs)
    stacked = ", ".join(f"'{s}', fail_{s}, sole_{s}" for s in RULE_STEPS)
    return wide.selectExpr(f"stack({len(RULE_STEPS)}, {stacked}) as (rule, failing_rows, sole_blocker_rows)").select(
        "rule", F.col("failing_rows").cast("long"), F.col("sole_blocker_rows").cast("long")
    )


def threshold_sensitivity_grid(
    flags: DataFrame,
    run_ts: dt.datetime,
    min_searches: tuple[int, ...] = (1, 2, 3, 4, 5),
    dormant_days: tuple[int, ...] = (14, 30, 60, 90),
) -> DataFrame:
    """Audience size for every (minimum searches, dormancy days) pair, in one pass.

    ``flags`` must come from ``rule_flags`` with a minimum of searches no
    larger than the smallest one here, so that its counts cover the grid.
    """
    fixed = F.col("churned") & F.col("has_phone") & F.col("sms_consent_rule") & F.col("not_suppressed") & F.col("dnd_clear")
    aggs, cells = [], []
    for m in min_searches:
        for p in dormant_days:
            name = f"m{m}_p{p}"
            cond = fixed & P.never_null(P.min_searches(m)) & P.never_null(P.dormant(run_ts, p))
            aggs.append(F.count_if(cond).alias(name))
            cells.append(f"{m}, {p}, {name}")
    wide = flags.agg(*aggs)
    return wide.selectExpr(f"stack({len(cells)}, {', '.join(cells)}) as (min_searches, dormant_days, audience_rows)").select(
        F.col("min_searches").cast("int"), F.col("dormant_days").cast("int"), F.col("audience_rows").cast("long")
    )


def suppression_reason_mix(flags: DataFrame, suppression: DataFrame) -> DataFrame:
    """Renters kept out only by the suppression list, counted per listed reason.

    A renter with two reasons counts under both; reasons are grouped as stored.
    """
    others = F.lit(True)
    for step in RULE_STEPS:
        if step != "not_suppressed":
            others = others & _flag(step)
    blocked = flags.where(others & ~F.col("not_suppressed")).select("renter_id").distinct()
    rows = suppression.where(F.col("renter_id").isNotNull()).join(blocked, "renter_id", "left_semi")
    return rows.groupBy("suppression_reason").agg(
        F.countDistinct("renter_id").alias("renters"), F.count(F.lit(1)).alias("list_rows")
    )


def email_without_consent(qualifying: DataFrame) -> DataFrame:
    """Audience rows that carry an email although email consent is not TRUE."""
    return qualifying.where(F.col("email").isNotNull() & ~F.coalesce(F.col("email_consent"), F.lit(False))).select(
        "renter_id", "email", "email_consent"
    )



def backfill_audience(
    profiles: DataFrame,
    activity: DataFrame,
    suppression: DataFrame,
    first: dt.date,
    last: dt.date,
    run_time: dt.time = dt.time(5, 0),
    rules: SegmentRules = SegmentRules(),
) -> DataFrame:
    """The audience of every run date from ``first`` to ``last``, each at ``run_time`` UTC, in one pass.

    A search at time ``ts`` counts for run date ``d`` when
    ``ts >= d + run_time - lookback``, i.e. for every ``d`` up to
    ``date(ts + lookback - run_time)``. Searches are therefore counted once per
    renter and *last counting date* (clipped to the range), which is at most
    one bucket per date of the range; a renter's count on ``d`` is the sum of
    its buckets from ``d`` on. Profile rows that pass the date-free rules then
    expand to the dates of the range, where dormancy, do-not-disturb and the
    search minimum are checked per date. Returns stage rows with ``run_date``.
    """
    if rules.bounded:
        raise ValueError("backfills count searches without an upper bound")
    if rules.min_searches < 1:
        raise ValueError("backfills need a positive minimum of searches")
    offset = dt.timedelta(hours=run_time.hour, minutes=run_time.minute, seconds=run_time.second)
    window_open = dt.datetime.combine(first, run_time, dt.timezone.utc) - dt.timedelta(days=rules.lookback_days)
    shift = rules.lookback_days * 86_400 - int(offset.total_seconds())
    searches = activity.where(
        (F.col("event_type") == F.lit(rules.search_event))
        & F.col("renter_id").isNotNull()
        & (F.col("event_timestamp") >= F.lit(window_open))
    )
    last_day = F.date_from_unix_date(F.floor((F.unix_seconds("event_timestamp") + F.lit(shift)) / F.lit(86_400)).cast("int"))
    buckets = (
        searches.select("renter_id", F.least(last_day, F.lit(last)).alias("bucket"))
        .groupBy("renter_id", "bucket")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("renter_id")
        .agg(F.collect_list(F.struct("bucket", "n")).alias("_buckets"))
    )
    eligible = (
        profiles.where(P.has_status(rules.status) & P.has_phone() & P.consents(rules.consent_column))
        .join(buckets, "renter_id", "inner")
        .join(suppressed_ids(suppression), "renter_id", "left_anti")
    )
    dated = eligible.select("*", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("run_date"))
    run_secs = F.unix_date("run_date").cast("long") * F.lit(86_400) + F.lit(int(offset.total_seconds()))
    run_ts = F.timestamp_seconds(run_secs)
    dormant_cut = F.timestamp_seconds(run_secs - F.lit(rules.dormant_days * 86_400))
    count = F.aggregate(
        F.filter("_buckets", lambda b: b["bucket"] >= F.col("run_date")), F.lit(0).cast("long"), lambda acc, b: acc + b["n"]
    )
    counted = dated.withColumn("search_count", count)
    kept = counted.where(
        (F.col("last_login") < dormant_cut)
        & (F.col("dnd_until").isNull() | (F.col("dnd_until") < run_ts))
        & (F.col("search_count") >= F.lit(rules.min_searches))
    )
    return kept.select(
        "renter_id",
        "email",
        "phone",
        "last_login",
        "search_count",
        F.datediff("run_date", F.date_from_unix_date(F.floor(F.unix_seconds("last_login") / F.lit(86_400)).cast("int")))
        .cast("long")
        .alias("days_since_login"),
        "run_date",
    )
