"""Session settings the jobs rely on, and where they keep their working tables.

Jobs compare naive UTC timestamps, so the session time zone is set to UTC. Lineage is cut
with reliable checkpoints in the folder the cluster names in ``spark.checkpoint.dir``; a
folder is chosen only when the session has none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Set the UTC session time zone and make sure a checkpoint folder is configured."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, configuring one only if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not configured:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            configured = warehouse.rstrip("/") + "/_checkpoints"
            spark.conf.set("spark.checkpoint.dir", configured)
        sc.setCheckpointDir(configured)
    if configured:
        return configured.rstrip("/")
    return sc.getCheckpointDir().rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job's tables."""
    return f"{checkpoint_root(spark)}/stargauge/{purpose}-{uuid.uuid4().hex}"

