"""Session set-up and the shared working folder of a job."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # checkpoint files are removed once the checkpointed data is out of use
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # streaming de-duplication keeps one key per seen id: keep it off-heap on disk
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app: str = "churnscope", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time zone so that day boundaries are UTC days, adaptive query
    execution for runtime coalescing and skew splitting, and no web UI.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    A folder set with ``SparkContext.setCheckpointDir`` is used when the
    setting is absent.  On a cluster it must name shared storage.  In local mode, when
    the setting is absent, a fresh folder is created and recorded so that
    later calls of the same session agree.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    value = tempfile.mkdtemp(prefix="churnscope-")
    spark.conf.set("spark.checkpoint.dir", value)
    return value


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure reliable checkpoints have a folder: the session's, else one in the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


# Layout version of stored state (models, keyed tables, stream checkpoints):
# a change of stored schemas moves state to a new folder instead of resuming
# state written in another layout.
STATE_LAYOUT = "v3"


def job_dir(spark: SparkSession, name: str, unique: bool = False) -> str:
    """Folder for one job's outputs under the shared folder."""
    base = f"{shared_dir(spark)}/churnscope/{STATE_LAYOUT}/{name}"
    return f"{base}/{uuid.uuid4().hex}" if unique else base


def location_key(location: str) -> str:
    """Folder name for a source folder: readable, and different for different folders."""
    name = re.sub(r"[^A-Za-z0-9]+", "_", location).strip("_")[-80:]
    return f"{name}_{hashlib.sha256(location.encode()).hexdigest()[:12]}"


def run_concurrently(tasks: dict, max_workers: int = 4) -> dict:
    """Run independent driver-side actions (e.g. writes of separate reports) at the same time.

    Spark schedules jobs submitted from several threads side by side, so
    small jobs that each use a few cores fill the cluster together instead
    of one after another.  Results come back keyed like ``tasks``; the first
    error is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
