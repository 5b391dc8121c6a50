"""Session settings and shared storage locations."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume: UTC session clock, adaptive execution with skew
# handling, and Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "quarry",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it, so every executor
    sees them and a lost executor never takes data with it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


# Version of the folder layout and of the state kept in it; a change to a
# job's stored state bumps it so no run resumes from incompatible state.
LAYOUT = "v4"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{storage_root(spark)}/quarry/{LAYOUT}/runs/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, source: str = "") -> str:
    """A stable folder for ``job`` over input ``source`` whose contents
    persist across runs (tables that reruns replace in place, stream
    checkpoints). Different inputs get different folders, so a stream
    checkpoint never mixes two sources."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/quarry/{LAYOUT}/{job}/{tag}"
