"""What came of the sends, who slips past the suppression list, and gauges of every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.functions.time import utc_date
from audience_engine.operators.ledger_reports import RUN_KEY, SENT, delivery_rates
from audience_engine.operators.segment import suppressed_ids
from audience_engine.operators.validation import audience_alerts

CONVERSIONS = {"applied": "application_start", "leased": "lease_signed"}


def campaign_conversions(ledger: DataFrame, activity: DataFrame, days: int = 14) -> DataFrame:
    """Renters who applied or signed a lease within ``days`` of a day's send, per campaign and run date.

    A conversion counts for the renter's latest send before it, so each send
    owns the time up to the renter's next one. The window holds one renter's
    sends in one campaign, at most one a run date.
    """
    sends = (
        ledger.where(F.col("outcome") == SENT)
        .select("campaign_id", "run_date", "finished_at", F.explode("recipients.renter_id").alias("renter_id"))
        .where(F.col("renter_id").isNotNull())
        .groupBy("campaign_id", "run_date", "renter_id")
        .agg(F.min("finished_at").alias("sent_at"))
    )
    following = F.lead("sent_at").over(Window.partitionBy("campaign_id", "renter_id").orderBy("sent_at", "run_date"))
    last = F.col("sent_at") + F.make_dt_interval(F.lit(days))
    owned = sends.withColumn("until", F.least(following, last))
    events = (
        activity.where(F.col("event_type").isin(*CONVERSIONS.values()) & F.col("renter_id").isNotNull())
        .select("renter_id", "event_type", "event_timestamp")
        .distinct()
    )
    during = (F.col("event_timestamp") > F.col("sent_at")) & (F.col("event_timestamp") <= F.col("until"))
    send_key = ["campaign_id", "run_date", "renter_id"]
    credited = owned.join(events, "renter_id").where(during).groupBy(*send_key).agg(
        *[F.max(F.col("event_type") == event).alias(name) for name, event in CONVERSIONS.items()]
    )
    # a converted renter's row joins the counts as a second row, so no second join is needed
    rows = sends.select("campaign_id", "run_date", F.lit(1).alias("sent"), F.lit(False).alias("applied"), F.lit(False).alias("leased")).unionByName(
        credited.select("campaign_id", "run_date", F.lit(0).alias("sent"), "applied", "leased")
    )
    counts = rows.groupBy("campaign_id", "run_date").agg(
        F.sum("sent").alias("renters_sent"),
        F.count_if("applied").alias("applied"),
        F.count_if("leased").alias("leased"),
        F.count_if(F.col("applied") | F.col("leased")).alias("converted"),
    )
    return counts.withColumn("conversion_rate", F.col("converted") / F.col("renters_sent"))


def suppressed_phone_numbers(profiles: DataFrame, suppression: DataFrame) -> DataFrame:
    """Consenting, unsuppressed renters whose phone number a suppressed renter also has.

    Numbers compare by their digits. Suppressed renters are counted per number
    before the join, so a number that many share costs one row on that side.
    """
    numbers = (
        profiles.where(F.col("renter_id").isNotNull())
        .select("renter_id", F.regexp_replace("phone", "[^0-9]", "").alias("phone_digits"), "sms_consent")
        .where(F.col("phone_digits") != "")
        .groupBy("renter_id", "phone_digits")
        .agg(F.coalesce(F.max("sms_consent"), F.lit(False)).alias("consents"))
    )
    listed = suppressed_ids(suppression)
    suppressed = numbers.join(listed, "renter_id", "left_semi").groupBy("phone_digits").agg(F.count("*").alias("suppressed_renters"))
    reachable = numbers.where("consents").join(listed, "renter_id", "left_anti")
    return reachable.join(suppressed, "phone_digits").select("renter_id", "phone_digits", "suppressed_renters")


def audience_gauges(stage: DataFrame, ledger: DataFrame, log: DataFrame, campaign_id: str) -> DataFrame:
    """Audience size, its deviation and rate-limit hits of every run, one row per run and metric.

    A staged date without any run, such as one that the gate blocked, is
    reported under ``campaign_id`` with no run id. All values come anew from
    the tables, so reporting a run again gives the same rows.
    """
    runs = ledger.select(*RUN_KEY).union(log.select(*RUN_KEY)).distinct()
    sizes = audience_alerts(stage).select(
        "run_date",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f"audience.{metric}").alias("metric"), F.col(column).cast("double").alias("value"))
                    for metric, column in (("size", "daily_total"), ("ratio_to_avg", "ratio"), ("z_score", "z_score"))
                ]
            )
        ),
    )
    columns = ["campaign_id", "run_id", "run_date", "metric", "value"]
    of_runs = runs.join(sizes, "run_date").select(*columns)
    without_run = sizes.join(runs, "run_date", "left_anti").select(
        F.lit(campaign_id).alias("campaign_id"), F.lit(None).cast("string").alias("run_id"), "run_date", "metric", "value"
    )
    limits = delivery_rates(ledger).select(
        "campaign_id", "run_id", "run_date", F.lit("esp.rate_limit_hits").alias("metric"), F.col("rate_limit_hits").cast("double").alias("value")
    )
    rows = of_runs.union(without_run).union(limits).where(F.col("value").isNotNull())
    return rows.withColumnRenamed("campaign_id", "pipeline")


def campaign_lift(stage: DataFrame, ledger: DataFrame, activity: DataFrame, campaign_id: str, days: int = 14, run_hour: int = 5) -> DataFrame:
    """Conversion of staged renters whom a campaign reached, of those it failed to reach, and the difference.

    A case is a renter staged on a run date, from the campaign's first to its
    last; renters with a send on another date up to ``days`` away are left out,
    because that send could have moved them. A case converts with an application
    or lease in the ``days`` days from the run on. One row, or none for a
    campaign without ledger rows.

    Everything is reduced to one row per renter and day first, days beginning
    at ``run_hour`` UTC like the runs. What came before and after is then read
    along each renter's days, whose number the calendar bounds.
    """
    own = ledger.where(F.col("campaign_id") == F.lit(campaign_id))
    first, last = own.agg(F.min("run_date"), F.max("run_date")).first()
    flags = lambda df, name: df.withColumn("kind", F.lit(name))
    staged = flags(stage.where(F.col("run_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).select("renter_id", F.col("run_date").alias("day")), "staged")
    sent = flags(own.where(F.col("outcome") == F.lit("SENT")).select(F.explode("recipients.renter_id").alias("renter_id"), F.col("run_date").alias("day")), "sent")
    moment = F.col("event_timestamp") - F.expr(f"interval {run_hour} hours")
    converted = flags(activity.where(F.col("event_type").isin(*CONVERSIONS.values())).select("renter_id", utc_date(moment).alias("day")), "converted")
    rows = staged.unionByName(sent).unionByName(converted).where("renter_id is not null and day is not null")
    by_day = rows.groupBy("renter_id", "day").agg(*[F.bool_or(F.col("kind") == name).alias(name) for name in ("staged", "sent", "converted")])

    order = Window.partitionBy("renter_id").orderBy("day")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    known = by_day.select(
        "staged",
        "sent",
        F.datediff("day", F.max(F.when(F.col("sent"), F.col("day"))).over(before)).alias("sent_before"),
        F.datediff(F.min(F.when(F.col("sent"), F.col("day"))).over(after), "day").alias("sent_after"),
        F.datediff(F.min(F.when(F.col("converted"), F.col("day"))).over(order.rowsBetween(0, Window.unboundedFollowing)), "day").alias("converted_after"),
    )
    apart = lambda c: F.coalesce(F.col(c) > days, F.lit(True))
    cases = known.where(F.col("staged") & apart("sent_before") & apart("sent_after"))
    converts = F.coalesce(F.col("converted_after") < days, F.lit(False)).cast("double")
    rates = cases.agg(F.count_if("sent").alias("reached"), F.count_if(~F.col("sent")).alias("missed"), F.avg(F.when(F.col("sent"), converts)).alias("reached_rate"), F.avg(F.when(~F.col("sent"), converts)).alias("missed_rate"))
    found = rates.select(F.lit(campaign_id).alias("campaign_id"), "*", (F.col("reached_rate") - F.col("missed_rate")).alias("lift"))
    return found.where(F.lit(first is not None))
