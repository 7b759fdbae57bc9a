"""Session helpers: shared scratch space and a session for command-line jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables there to cut lineage, so every machine must
    see it.  A session whose master is ``local`` has one machine only; there a
    fresh folder is made when none is set.  On a cluster an unset folder is an
    error.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not d:
        master = sc.master or ""
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        d = tempfile.mkdtemp(prefix="cumulus-checkpoints-")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    return d


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of ``name``."""
    return f"{shared_dir(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"


def job_session(app_name: str) -> SparkSession:
    """A session for a command-line job: adaptive execution on, UTC session time."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )
