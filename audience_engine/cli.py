"""Command line for schedulers: run the daily campaign, or any job into a Parquet folder.

    spark-submit --py-files audience_engine.zip audience_engine/cli.py run \\
        --tables s3://bucket/tables --stage s3://bucket/audience_stage \\
        --ledger s3://bucket/delivery_ledger --run-log s3://bucket/campaign_log \\
        --client mycompany.sms:Client --run-ts 2026-03-02T05:00:00+00:00 --lanes 8 --breaker

    spark-submit --py-files audience_engine.zip audience_engine/cli.py job delivery_totals --tables s3://bucket/tables --output s3://bucket/reports/delivery_totals

``run`` exits with status 2 when the gate blocks the send or the breaker
opened, so the scheduler marks the run failed; a rerun resumes the send.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import sys

from pyspark.sql import SparkSession

from audience_engine.operators.delivery import BreakerPolicy
from audience_engine.plans import campaign, modeling, quality, reports, scoring, segmentation, streaming, validation

JOB_MODULES = [segmentation, validation, scoring, campaign, reports, quality, streaming, modeling]


def _load(path: str):
    module, _, attr = path.partition(":")
    return getattr(importlib.import_module(module), attr)


def _job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and inspect.isfunction(fn) and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="audience_engine")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="segment, stage, validate, gate, send and log one day")
    run.add_argument("--tables", required=True)
    run.add_argument("--stage", required=True)
    run.add_argument("--ledger", required=True)
    run.add_argument("--run-log", required=True)
    run.add_argument("--client", required=True, help="module:factory of the provider client")
    run.add_argument("--run-ts", required=True)
    run.add_argument("--campaign-id", default="cmp_lapsed_renters_sms")
    run.add_argument("--lanes", type=int, default=1, help="parallel call sequences, which is also how many calls the provider gets at once")
    run.add_argument("--breaker", action="store_true")
    run.add_argument("--replay", action="store_true", help="add earlier failed recipients once each")
    run.add_argument("--min-score-coverage", type=float, help="make it a scored send gated on fresh score coverage")
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--tables", required=True)
    job.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"audience_engine {args.command}").getOrCreate()
    if args.command == "job":
        _job(args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.output)
        return 0
    try:
        result = campaign.campaign_run(
            spark,
            args.tables,
            _load(args.client),
            run_ts=args.run_ts,
            campaign_id=args.campaign_id,
            stage_path=args.stage,
            ledger_path=args.ledger,
            run_log_path=args.run_log,
            lanes=args.lanes,
            breaker=BreakerPolicy() if args.breaker else None,
            include_replay=args.replay,
            min_score_coverage=args.min_score_coverage,
        )
    except campaign.CampaignRunError as failed:
        print(json.dumps(failed.result.first().asDict(), default=str))
        logging.error("%s", failed)
        return 2
    print(json.dumps(result.first().asDict(), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
