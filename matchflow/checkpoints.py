"""Where iterative jobs cut lineage and where jobs keep their written tables.

Both live under the shared folder the session names in `spark.checkpoint.dir`, so any executor can
read what another wrote, and a lost executor never takes a needed intermediate result with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When none is set and Spark runs in local mode (one machine, as in tests), a fresh folder is
    made and set; on a cluster a missing setting is an error, since a machine-local folder would not
    be visible to other executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="matchflow-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path for a table written by job `name`, under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/matchflow/{name}-{uuid.uuid4().hex}"
