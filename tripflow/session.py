"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Wire times carry no zone and are UTC; day and hour boundaries are UTC too.
SESSION_ZONE = "UTC"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every job calls this first."""
    if spark.conf.get("spark.sql.session.timeZone") != SESSION_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_ZONE)
    return spark


def build_session(master: str = "local[*]", app: str = "tripflow", **conf: str) -> SparkSession:
    """A session with the settings the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", SESSION_ZONE)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs: ``spark.checkpoint.dir``.

    When the session names none (a local test session), one is made under the
    system temp dir and recorded in the session, so later calls share it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        import tempfile

        base = tempfile.mkdtemp(prefix="tripflow-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Jobs that run Python on executors (the trip tracker, the replay source)
    call this; it zips the package into the work folder and adds it with
    ``addPyFile``, the same as ``--py-files`` at submit time.
    """
    if spark.conf.get("tripflow.shipped", "false") == "true":
        return
    import shutil

    pkg = os.path.dirname(os.path.abspath(__file__))
    target = work_dir(spark, "pyfiles")
    os.makedirs(target, exist_ok=True)
    archive = shutil.make_archive(
        os.path.join(target, "tripflow"), "zip", root_dir=os.path.dirname(pkg), base_dir=os.path.basename(pkg)
    )
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("tripflow.shipped", "true")
