"""Reports over the delivery ledger: one row per provider batch of every run.

A batch is identified by (campaign_id, run_date, run_id, lane, batch_no);
rows equal on that key are re-appended copies and count once. Collapsing
copies on the key instead of on every column keeps the recipient arrays out
of the shuffle key.

Per-renter reports explode the recipient arrays with ``inline``/``explode``;
each array holds at most one batch (100 recipients by default), so the
explosion is bounded per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.functions.scalars import delivery_outcome
from audience_engine.functions.time import seconds_between

BATCH_KEY = ["campaign_id", "run_date", "run_id", "lane", "batch_no"]
RUN_KEY = ["campaign_id", "run_date", "run_id"]
SENT = "SENT"


def distinct_batches(ledger: DataFrame) -> DataFrame:
    """The ledger with re-appended copies of a batch row collapsed to one."""
    return ledger.dropDuplicates(BATCH_KEY)


def counted_batches(ledger: DataFrame) -> DataFrame:
    """Distinct batches with ``n_recipients`` in place of the recipients, which then stay out of the shuffle."""
    own = [c for c in ledger.columns if c != "recipients"]
    return distinct_batches(ledger.select(*own, recipient_count().alias("n_recipients")))


def sent_renters(ledger: DataFrame) -> DataFrame:
    """A row for each renter that a sent batch went to, with the batch's key and start; copies count once."""
    sent = ledger.where(_is_sent()).select(*BATCH_KEY, "started_at", F.explode("recipients.renter_id").alias("renter_id"))
    return sent.where(F.col("renter_id").isNotNull()).distinct()


def batch_seconds(ledger: DataFrame) -> DataFrame:
    """Campaign, run date and duration in seconds of every distinct batch with a provider call."""
    called = counted_batches(ledger).where(F.col("attempts") > 0)
    return called.select("campaign_id", "run_date", seconds_between("started_at", "finished_at").alias("seconds"))


def recipient_count() -> F.Column:
    return F.when(F.col("recipients").isNull(), F.lit(0)).otherwise(F.size("recipients")).cast("long")


def _is_sent() -> F.Column:
    return F.col("outcome") == F.lit(SENT)


def _sum_long(c: F.Column) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def classify_outcome(ledger: DataFrame) -> DataFrame:
    """Every ledger row with its stored outcome and the outcome its status and attempts imply."""
    return ledger.select(*BATCH_KEY, "status_code", "attempts", "outcome", delivery_outcome().alias("classified"))


def delivery_totals(ledger: DataFrame) -> DataFrame:
    """Sent, failed and skipped totals, batch count and elapsed time per run.

    Sent counts whole batches the provider accepted (status 200); their
    provider-reported failures do not reduce it. Skipped is the provider's
    count on accepted batches.
    """
    n = F.col("n_recipients")
    return counted_batches(ledger).groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("batches"),
        _sum_long(F.when(_is_sent(), n)).alias("total_sent"),
        _sum_long(F.when(~_is_sent(), n)).alias("total_failed"),
        _sum_long(F.when(_is_sent(), F.coalesce(F.col("provider_skipped"), F.lit(0)))).alias("total_skipped"),
        seconds_between(F.min("started_at"), F.max("finished_at")).alias("elapsed_seconds"),
    )


def delivery_rates(ledger: DataFrame) -> DataFrame:
    """Error rate, rate-limit answers and retried batches per run."""
    n = F.col("n_recipients")
    agg = counted_batches(ledger).groupBy(*RUN_KEY).agg(
        _sum_long(n).alias("attempted"),
        _sum_long(F.when(~_is_sent(), n)).alias("failed"),
        _sum_long(F.col("rate_limit_hits")).alias("rate_limit_hits"),
        F.count_if(F.col("attempts") > 1).alias("batches_retried"),
    )
    rate = F.try_divide(F.col("failed").cast("double"), F.col("attempted").cast("double"))
    return agg.select(*RUN_KEY, "attempted", "failed", rate.alias("error_rate"), "rate_limit_hits", "batches_retried")


def dead_letters(ledger: DataFrame) -> DataFrame:
    """Every recipient of a batch that was not sent, with the batch's key and outcome."""
    failed = distinct_batches(ledger.where(~_is_sent()))
    return failed.select(*BATCH_KEY, "outcome", F.inline("recipients"))


def sent_recipients(ledger: DataFrame) -> DataFrame:
    """One row per recipient element of a sent batch."""
    sent = distinct_batches(ledger.where(_is_sent()))
    return sent.select(*BATCH_KEY, F.inline("recipients"))


def double_send_detection(ledger: DataFrame) -> DataFrame:
    """Renters sent the same campaign more than once for one run date."""
    sends = sent_recipients(ledger)
    grouped = sends.groupBy("campaign_id", "run_date", "renter_id").agg(
        F.count(F.lit(1)).alias("sends"), F.countDistinct("run_id").alias("runs")
    )
    return grouped.where(F.col("sends") > 1)


def contact_frequency(ledger: DataFrame) -> DataFrame:
    """Per campaign and renter: days sent, sends, first and last date and the longest gap.

    The distinct sent dates of a renter are at most the number of run dates,
    so they are gathered into a sorted array and the longest gap is read off
    adjacent elements without a window.
    """
    sends = sent_recipients(ledger)
    grouped = sends.groupBy("campaign_id", "renter_id").agg(
        F.sort_array(F.collect_set("run_date")).alias("_dates"), F.count(F.lit(1)).alias("sends")
    )
    dates = F.col("_dates")
    gaps = F.zip_with(F.slice(dates, 2, 1 << 30), dates, lambda later, earlier: F.datediff(later, earlier))
    return grouped.select(
        "campaign_id",
        "renter_id",
        F.size(dates).cast("long").alias("sent_days"),
        "sends",
        F.element_at(dates, 1).alias("first_sent_date"),
        F.element_at(dates, -1).alias("last_sent_date"),
        F.array_max(F.filter(gaps, lambda g: g.isNotNull())).cast("int").alias("max_gap_days"),
    )


def breaker_open_summary(ledger: DataFrame) -> DataFrame:
    """Per run and lane with an open breaker: skipped batches, their recipients, and the failures before.

    The open-batch statistics are one row per lane, a small side that Spark
    broadcasts at run time when it is small enough; the lane's rows are then
    counted by a partial aggregate, so a long lane is never one hot join key.
    """
    lane_key = RUN_KEY + ["lane"]
    rows = counted_batches(ledger)
    is_open = F.col("outcome") == F.lit("CIRCUIT_OPEN")
    opened = rows.where(is_open).groupBy(*lane_key).agg(
        F.count(F.lit(1)).alias("open_batches"),
        _sum_long(F.col("n_recipients")).alias("open_recipients"),
        F.min("started_at").alias("first_open_at"),
    )
    failure = (F.col("status_code") >= F.lit(500)) | (F.col("outcome") == F.lit("ERROR"))
    before = (
        rows.where(failure)
        .select(*lane_key, "started_at")
        .join(opened.select(*lane_key, "first_open_at"), lane_key)
        .where(F.col("started_at") < F.col("first_open_at"))
        .groupBy(*lane_key)
        .agg(F.count(F.lit(1)).alias("failures_before"))
    )
    return opened.join(before, lane_key, "left").select(
        *lane_key,
        "open_batches",
        "open_recipients",
        "first_open_at",
        F.coalesce(F.col("failures_before"), F.lit(0)).cast("long").alias("failures_before"),
    )


def outcome_mix_by_day(ledger: DataFrame) -> DataFrame:
    """Batches, recipients and runs per day, outcome and status code."""
    return counted_batches(ledger).groupBy("campaign_id", "run_date", "outcome", "status_code").agg(
        F.count(F.lit(1)).alias("batches"), _sum_long(F.col("n_recipients")).alias("recipients"), F.countDistinct("run_id").alias("runs")
    )


def rate_limit_by_day(ledger: DataFrame) -> DataFrame:
    """Rate limiting per campaign and day: limited batches, 429 answers, exhausted batches, time waited."""
    return counted_batches(ledger).groupBy("campaign_id", "run_date").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("rate_limit_hits") > 0).alias("limited_batches"),
        _sum_long(F.col("rate_limit_hits")).alias("rate_limit_hits"),
        F.count_if(F.col("outcome") == F.lit("RATE_LIMITED")).alias("rate_limited_batches"),
        F.coalesce(F.sum("backoff_seconds"), F.lit(0.0)).alias("backoff_seconds"),
    )


def batch_latency_percentiles(ledger: DataFrame) -> DataFrame:
    """Nearest-rank median and 95th percentile and the maximum batch duration per run.

    Batches are counted per tenth of a second first. Only the tenth that a
    percentile falls into is then looked at by the microsecond, so no task
    holds more than 100,000 different durations of a run, however many
    batches the run has.
    """
    called = counted_batches(ledger).where(F.col("attempts") > 0)
    lasted = (F.unix_micros("finished_at") - F.unix_micros("started_at")).alias("micros")
    counts = called.select(F.struct(*RUN_KEY).alias("run"), lasted).groupBy("run", "micros").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("tenth", F.floor(F.col("micros") / F.lit(100_000)))
    runs = counts.groupBy("run").agg(F.sum("n").alias("batches"), F.max("micros").alias("longest"))

    run = Window.partitionBy("run")
    tenths = counts.where(F.col("micros").isNotNull()).groupBy("run", "tenth").agg(F.sum("n").alias("n"))
    upto = F.sum("n").over(run.orderBy("tenth"))
    tenths = tenths.select("run", "tenth", (upto - F.col("n")).alias("before"), upto.alias("upto"), F.sum("n").over(run).alias("total"))
    tenths = tenths.withColumn("percent", F.explode(F.array(F.lit(50), F.lit(95))))
    reached = lambda count: 100 * F.col(count) >= F.col("percent") * F.col("total")
    tenths = tenths.where(reached("upto") & ~reached("before")).drop("upto")
    earlier = F.sum("n").over(Window.partitionBy("run", "percent").orderBy("micros"))
    near = counts.join(tenths, ["run", "tenth"]).withColumn("upto", F.col("before") + earlier).where(reached("upto"))
    found = near.groupBy("run").agg(*[F.min(F.when(F.col("percent") == p, F.col("micros"))).alias(f"p{p}") for p in (50, 95)])
    seconds = lambda c: F.col(c).cast("double") / F.lit(1_000_000.0)
    return runs.join(found, "run", "left").select(
        "run.*", "batches", seconds("p50").alias("p50_seconds"), seconds("p95").alias("p95_seconds"), seconds("longest").alias("max_seconds")
    )


def provider_reported_totals(ledger: DataFrame) -> DataFrame:
    """The provider's own counts on sent batches against the batch sizes counted as sent."""
    sent = counted_batches(ledger.where(_is_sent()))
    ps, pf, pk = (F.coalesce(F.col(c), F.lit(0)) for c in ("provider_sent", "provider_failed", "provider_skipped"))
    return sent.groupBy(*RUN_KEY).agg(
        _sum_long(F.col("n_recipients")).alias("counted_sent"),
        _sum_long(ps).alias("provider_sent"),
        _sum_long(pf).alias("provider_failed"),
        _sum_long(pk).alias("provider_skipped"),
        F.count_if((ps + pf + pk) != F.col("n_recipients")).alias("mismatched_batches"),
    )


def unsent_after_reruns(ledger: DataFrame) -> DataFrame:
    """Per campaign and date: runs, renters submitted, delivered, never delivered, and never delivered behind an open breaker."""
    rows = distinct_batches(ledger.select(*BATCH_KEY, "outcome", F.col("recipients.renter_id").alias("renter_ids")))
    day = ["campaign_id", "run_date"]
    runs = rows.groupBy(*day).agg(F.countDistinct("run_id").alias("runs"))
    per_renter = (
        rows.select(*day, "outcome", F.explode("renter_ids").alias("renter_id"))
        .where(F.col("renter_id").isNotNull())
        .groupBy(*day, "renter_id")
        .agg(
            F.max(_is_sent()).alias("_delivered"),
            F.max(F.col("outcome") == F.lit("CIRCUIT_OPEN")).alias("_open"),
        )
    )
    counts = per_renter.groupBy(*day).agg(
        F.count(F.lit(1)).alias("submitted"),
        F.count_if("_delivered").alias("delivered"),
        F.count_if(~F.col("_delivered") & F.col("_open")).alias("never_delivered_open"),
    )
    joined = runs.join(counts, day, "left")
    submitted = F.coalesce(F.col("submitted"), F.lit(0)).cast("long")
    delivered = F.coalesce(F.col("delivered"), F.lit(0)).cast("long")
    return joined.select(
        *day,
        "runs",
        submitted.alias("submitted"),
        delivered.alias("delivered"),
        (submitted - delivered).alias("never_delivered"),
        F.coalesce(F.col("never_delivered_open"), F.lit(0)).cast("long").alias("never_delivered_open"),
    )


def approx_campaign_reach(ledger: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct renters reached per campaign, with the exact number of sends.

    An HLL sketch with 2^16 buckets has a relative standard error near 0.4%;
    below a few thousand distinct values it stores the hashes themselves and
    is exact. Sketches merge across tasks, so the estimate is one pass.
    """
    sends = sent_recipients(ledger)
    return sends.groupBy("campaign_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("renter_id", lg_config_k)).cast("long").alias("reach_estimate"),
        F.count(F.lit(1)).alias("sends"),
    )


def sent_after_suppression(ledger: DataFrame, suppression: DataFrame) -> DataFrame:
    """Sends to renters who were already on the suppression list when the batch started.

    The suppression list is first reduced to each renter's earliest listing
    (a partial aggregate), so the join meets one row per renter.
    """
    first_listed = (
        suppression.where(F.col("renter_id").isNotNull() & F.col("suppressed_at").isNotNull())
        .groupBy("renter_id")
        .agg(F.min("suppressed_at").alias("first_suppressed_at"))
    )
    sends = distinct_batches(ledger.where(_is_sent())).select(
        *BATCH_KEY, F.col("started_at").alias("sent_at"), F.explode("recipients.renter_id").alias("renter_id")
    )
    joined = sends.join(first_listed, "renter_id").where(F.col("first_suppressed_at") < F.col("sent_at"))
    return joined.select(*RUN_KEY, "lane", "batch_no", "renter_id", "sent_at", "first_suppressed_at")
