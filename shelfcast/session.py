"""Where jobs keep what they write: output tables, saved models, stream state.

Everything lives under one shared root. A deployment names it with
``spark.shelfcast.output.dir``; otherwise the cluster's checkpoint folder
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``) is used, so that
outputs and lineage cuts land on storage every executor can reach.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.shelfcast.output.dir"


def storage_root(spark: SparkSession) -> str:
    """Shared folder for job outputs; raises on a cluster session that names none."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session with no shared folder: use a fresh private
        # folder for this session. Cluster sessions must name a shared one.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared output folder: set spark.checkpoint.dir (or "
            f"{OUTPUT_DIR_CONF}) to a folder all executors can reach."
        )
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path of a job's output under the shared root, e.g. ``('tables', 'orders')``."""
    return "/".join([storage_root(spark), "shelfcast", *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point Spark's checkpointing at the shared root when it has no folder yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(output_path(spark, "checkpoints"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; storage errors are raised."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
