"""Spark session settings and the shared work folder.

Jobs that materialise tables (enriched events, keyed performance rows, alerts,
index documents) write them below one root folder.  On a cluster that root is
the shared folder named by ``spark.checkpoint.dir`` (or ``spark.tarmac.workDir``
when a deployment wants its tables elsewhere).  Only a local session without
either setting gets a fresh temporary folder, which is then also registered as
its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.tarmac.workDir"

# Session settings every job relies on: UTC wall-clock time, ANSI on, AQE with
# partition coalescing and skew-join splitting so a hot flight number does not
# end up in a single task.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tarmac",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false") \
        .config("spark.ui.showConsoleProgress", "false")
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    conf_value = spark.conf.get("spark.checkpoint.dir", None)
    if conf_value:
        return conf_value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def work_root(spark: SparkSession) -> str:
    """Shared folder below which jobs write their tables.

    Reads ``spark.tarmac.workDir`` or ``spark.checkpoint.dir`` from the session.
    A local session without either gets a new temporary folder; a cluster
    session without either is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None) or _checkpoint_dir(spark)
    if configured:
        root = configured.rstrip("/")
    else:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or spark.tarmac.workDir) to a shared folder")
        root = tempfile.mkdtemp(prefix="tarmac-work-")
        spark.conf.set(WORK_DIR_CONF, root)
    # Reliable checkpoints go to the session's checkpoint folder; only when
    # none is set does one below the work root take its place.
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run used, for one job's outputs."""
    return f"{work_root(spark)}/tarmac-runs/{job}/{uuid.uuid4().hex}"
