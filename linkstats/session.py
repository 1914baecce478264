"""Session helpers: the shared folder that jobs write their outputs to.

Jobs never write to machine-local temporary folders on a cluster.  They write
under the shared folder that the cluster names in ``spark.checkpoint.dir``;
each run takes a fresh sub-folder, so reruns never append twice to the same
output.  Only a local-mode session without that setting (a test or a laptop
run) gets a folder of its own, which is then recorded as the setting.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for outputs and checkpoints of this session."""
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder shared by all executors before running linkstats jobs"
        )
    folder = tempfile.mkdtemp(prefix="linkstats-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd-checkpoints"))
    return folder


def new_output_path(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/linkstats/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that Spark itself would read it from."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)
