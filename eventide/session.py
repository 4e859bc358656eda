"""Session settings the operators rely on, and where jobs keep scratch data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: event times are UTC, and adaptive execution
# coalesces small shuffles and splits skewed join partitions at run time.
_REQUIRED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library's results depend on.

    Only runtime SQL settings are touched, so this is safe on a shared
    session that was built elsewhere.
    """
    for key, value in _REQUIRED.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, set up for use.

    ``spark.checkpoint.dir`` (or a folder already given to
    ``SparkContext.setCheckpointDir``) wins. Only a local-mode session, whose
    executors share the driver's disk, falls back to a fresh local folder;
    on a cluster an unset folder is an error raised by the caller.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current is None and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-checkpoints-"))
        current = sc.getCheckpointDir()
    return current


def scratch_root(spark: SparkSession) -> str:
    """A fresh folder under the shared checkpoint folder for one job run.

    Jobs that cut lineage or keep intermediate tables write below it. It
    must be shared storage on a cluster, so it is taken from the session's
    ``spark.checkpoint.dir`` and never from a machine-local default.
    """
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(or call SparkContext.setCheckpointDir) before running this job"
        )
    return f"{root.rstrip('/')}/eventide-{uuid.uuid4().hex}"
