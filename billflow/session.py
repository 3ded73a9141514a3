"""Where a job keeps the files it writes: the cluster's shared checkpoint folder.

Jobs that publish tables, keep streaming checkpoints or cut long lineage need
a folder every executor can reach. That is the folder the cluster names in
``spark.checkpoint.dir``. Where it names none, the session's warehouse folder
serves, which every session has and every executor reaches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to one in the warehouse when missing."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` inside the shared folder."""
    return f"{shared_folder(spark)}/billflow/{name}/{uuid.uuid4().hex}"
