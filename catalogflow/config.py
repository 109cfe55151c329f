"""Session settings and the shared working folder.

Jobs that must cut lineage or keep state (versioned tables, streaming
checkpoints, the reply store) write under the folder that the cluster names in
``spark.checkpoint.dir``. That folder must be on shared storage. A folder of
our own is created only when the session names none, which is the case for
local tests.
"""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Of stored tables: catalogs are text with many repeats, of which Spark's default leaves more.
COMPRESSION = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """Root folder on shared storage for state written by these jobs.

    A session that names no folder gets a temporary one when everything runs
    in a single process. On a cluster that would leave each executor's part of
    a result on its own disk, so there the missing setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="catalogflow-")
        log.warning("%s is unset; using %s", CHECKPOINT_CONF, root)
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Used for intermediate results that several later steps read, so that
    expensive work (parsing documents, joins) runs once, and so that a lost
    executor costs a re-read instead of recomputing the whole lineage. Unlike
    an RDD checkpoint, the plan runs once (a checkpoint computes it a second
    time to save it), and later readers get column pruning and filter
    pushdown on the stored files.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "stages")
    df.write.option("compression", COMPRESSION).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root, e.g. ``job_dir(spark, 'state', 'snapshot')``."""
    return "/".join([shared_dir(spark), *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the shared root for one run's output."""
    return job_dir(spark, *parts, uuid.uuid4().hex)
