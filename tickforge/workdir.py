"""Where jobs put state they write themselves: checkpoints and result tables.

On a cluster this must be shared storage. It is taken from the session's
``spark.checkpoint.dir`` setting (or the context's checkpoint directory);
the library never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def base_dir(spark: SparkSession) -> str:
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints and result tables")
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint base for one run of one job."""
    return f"{base_dir(spark)}/tickforge/{name}-{uuid.uuid4().hex[:12]}"
