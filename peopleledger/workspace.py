"""Where jobs that must persist state write their tables.

Jobs that write (merges, key maps, landing files, stream checkpoints) put
their output under the shared folder named by ``spark.checkpoint.dir``. A
session without one may only be a local one; there a private folder is made
so that tests and single-machine runs work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables; set on local sessions if absent."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for written tables"
        )
    root = tempfile.mkdtemp(prefix="peopleledger-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


_made: set[str] = set()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh path for one run of ``job`` under the shared folder; Spark's writers create it."""
    path = f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
    _made.add(path)
    return path


def clear_run_dir(spark: SparkSession, path: str) -> None:
    """Remove all tables under a path that ``new_run_dir`` gave this process, once nothing reads them any more.

    Spark drops what a folder holds before it overwrites it, on every file
    system it can write to, so an empty table takes the place of the others.
    """
    if path not in _made:
        raise ValueError(f"{path} was not made by this run")
    spark.range(0).coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    _made.remove(path)
