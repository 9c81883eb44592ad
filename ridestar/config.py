"""Where jobs keep their tables, checkpoints and staging data.

Jobs never use a machine-local temporary folder.  Everything they write goes
under one shared root: the ``ridestar.warehouse.dir`` setting when present,
else a ``ridestar`` folder inside the cluster's ``spark.checkpoint.dir``.
Only a local-mode session without either setting gets a fresh folder of its
own (the case of tests and laptops).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "ridestar.warehouse.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Without the setting, a folder registered on the context counts; a local
    session that has neither gets a fresh one.  A cluster session without
    either is a configuration error: executors could not share the path.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not root:
            if not context.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
            root = tempfile.mkdtemp(prefix="ridestar-")
        context.setCheckpointDir(root)
    return (root or context.getCheckpointDir()).rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse's path tables."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/ridestar"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the warehouse root for one run of a job."""
    return f"{warehouse_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
