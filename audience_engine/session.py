"""Session settings and the shared working folder of a job.

Every job pins the session time zone to UTC: run instants, dates of
timestamps and day intervals are defined in UTC, and a session in another
zone would shift day boundaries and clock changes.

Jobs that write (stage partitions, ledgers, run logs, stream checkpoints)
put their output under the folder the cluster names in ``spark.checkpoint.dir``,
which on a cluster is shared storage that survives the loss of an executor.
Only a local session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import importlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for job output and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. A local session without
    it gets a fresh folder, which is also registered as the checkpoint folder;
    a cluster session without it is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder; jobs write their output and checkpoints there"
        )
    root = tempfile.mkdtemp(prefix="audience-engine-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the shared work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


_shipped: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package: str = "audience_engine") -> None:
    """Make a package importable in the Python workers of a local session.

    Code that runs on executors (the provider calls) is pickled by reference
    to its module. On a cluster the package is deployed with the job
    (``--py-files`` or an installed wheel); a local session started from a
    source checkout gets the package zipped and added with ``addPyFile``, once
    per application.
    """
    sc = spark.sparkContext
    key = (sc.applicationId, package)
    if key in _shipped or not _is_local(spark):
        return
    root = os.path.dirname(importlib.import_module(package).__file__)
    archive = os.path.join(tempfile.mkdtemp(prefix="pyfiles-"), f"{package}.zip")
    base = os.path.dirname(root)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(root):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(archive)
    _shipped.add(key)
