"""The shared work root, run folders and reads of tables that do not exist yet."""

from __future__ import annotations

from audience_engine.session import CHECKPOINT_CONF, configure, new_run_folder, work_root
from audience_engine.sources.schemas import DELIVERY_LEDGER
from audience_engine.sources.tables import read_or_empty


def test_work_root_comes_from_the_checkpoint_setting(spark):
    root = work_root(spark)
    assert root == spark.conf.get(CHECKPOINT_CONF).rstrip("/")
    first, second = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert first != second and first.startswith(f"{root}/job/")


def test_missing_tables_read_as_empty_with_their_schema(spark, tmp_path):
    df = read_or_empty(spark, str(tmp_path / "not_written_yet"), DELIVERY_LEDGER)
    assert df.count() == 0 and df.schema == DELIVERY_LEDGER


def test_configure_pins_utc(spark):
    configure(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
