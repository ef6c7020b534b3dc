"""The command line runs a job into a Parquet folder."""

from __future__ import annotations

from audience_engine import cli
from table_results import tables_dir


def test_job_command_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "totals")
    assert cli.main(["job", "delivery_totals", "--tables", tables_dir("sf0.01"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 30


def test_unknown_job_is_refused():
    try:
        cli._job("no_such_job")
    except SystemExit as refused:
        assert "unknown job" in str(refused)
    else:
        raise AssertionError("an unknown job name must be refused")


class AcceptAll:
    """A provider made up for the tests that accepts every batch."""

    def send_batch(self, request):
        from audience_engine.operators.delivery import ProviderResponse

        return ProviderResponse(200, {"total_skipped": 0})


def test_run_command_sends_and_logs(spark, tmp_path, capsys):
    import sys

    from pyspark import cloudpickle

    from audience_engine.sources.ledger import read_ledger, read_run_log

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    args = [
        "run",
        "--tables", tables_dir("sf0.01"),
        "--stage", str(tmp_path / "stage"),
        "--ledger", str(tmp_path / "ledger"),
        "--run-log", str(tmp_path / "log"),
        "--client", f"{__name__}:AcceptAll",
        "--run-ts", "2026-03-02T05:00:00+00:00",
        "--lanes", "1",
    ]
    assert cli.main(args) == 0
    assert '"passed": true' in capsys.readouterr().out
    assert read_ledger(spark, str(tmp_path / "ledger")).count() > 0
    assert read_run_log(spark, str(tmp_path / "log")).count() == 1
