"""Session settings and the shared work folder.

Jobs that write tables or keep streaming progress need a folder every executor
can reach. On a cluster that is the folder named by ``spark.checkpoint.dir``;
the jobs read it from the session and never fall back to a machine-local
folder there. Only a local-mode session without that setting (tests, a laptop)
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins from
# runtime sizes, coalesces small shuffle partitions and splits skewed ones (one
# product or postal code can hold a large share of all lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming jobs remember every row_id; this store keeps them on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoints that cut a job's lineage are removed once their DataFrame is
    # no longer referenced, so the shared folder does not fill up run by run.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "shopframe", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session with the recommended settings (UI off)."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, created for local sessions only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="shopframe-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/shopframe/{job}/{uuid.uuid4().hex}"
