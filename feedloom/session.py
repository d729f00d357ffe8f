"""Working folders for jobs that write tables, checkpoints or exports.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent (a local session,
as in tests) is a fresh local folder created and set as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for. Adaptive execution sizes broadcast joins
# from measured data, splits skewed join partitions and merges small ones;
# Arrow batches are cut by bytes because feed documents and pages are large
# rows; times are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "64MB",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_CONF`` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set to a new local one if unset."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        current = tempfile.mkdtemp(prefix="feedloom-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, unique to this run."""
    return f"{shared_dir(spark)}/feedloom/{job}/{uuid.uuid4().hex}"
