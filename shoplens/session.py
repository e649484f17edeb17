"""Session settings and the shared work folder.

The library never relies on the session time zone: every timestamp is a
``timestamp_ntz`` and months are calendar dates.  It works with ANSI mode on.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and
# partition counts from runtime sizes, splits skewed join partitions (one hot
# customer, product or seller) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Size coalesced partitions by the advisory bytes, not by the largest
    # possible parallelism: on a large cluster that keeps tasks near 128 MB.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Delete a checkpoint's files once nothing refers to it any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shoplens", **conf: str) -> SparkSession:
    """Create (or get) a session with the recommended settings plus ``conf``.

    For large inputs also set ``spark.sql.shuffle.partitions`` to about the
    largest shuffle's bytes / 128 MB; adaptive execution coalesces the
    partitions of smaller shuffles back down.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream progress and job outputs.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Only a local-mode session without one gets a fresh
    folder of its own; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster session")
        root = tempfile.mkdtemp(prefix="shoplens-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder for tables that a job writes only to read them again.

    Results are read from it lazily, so it stays until the application ends and is
    deleted then.
    """
    sc = spark.sparkContext
    parent = sc._jvm.org.apache.hadoop.fs.Path(run_folder(spark, name))
    store = parent.getFileSystem(sc._jsc.hadoopConfiguration())
    store.mkdirs(parent)
    store.deleteOnExit(parent)
    return f"{parent.toString()}/data"
