"""Session helpers: a tuned builder for running jobs, and the shared folder for state and outputs.

Jobs that write tables or keep state (incremental loads, streams, report
bundles) put them under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage visible to every executor. Only a local session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# splits skewed partitions at run time; UTC keeps dates independent of hosts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tillroll", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def folder_tag(folder: str) -> str:
    """A short name that differs between input folders."""
    return hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for state and outputs.

    Read from ``spark.checkpoint.dir``. A local-mode session without the
    setting gets a fresh temporary folder, which is then also registered as the
    checkpoint folder; any other session without it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
    local = tempfile.mkdtemp(prefix="tillroll-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that neither reuse nor a lost executor computes it again."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def job_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder for one job under the configured shared folder; ``fresh`` adds a unique run folder.

    Without ``fresh`` it is the same in every session that has ``spark.checkpoint.dir`` set.
    """
    base = (spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)).rstrip("/")
    path = "/".join([base, "tillroll", *parts] + ([uuid.uuid4().hex] if fresh else []))
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
