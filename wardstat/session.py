"""Session-level helpers: table paths, the shared scratch folder and lineage cuts."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one stored table inside a warehouse folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    return current or None


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every executor must see it, so it is never chosen here on a cluster.  In
    local mode, where one machine is the whole cluster, an unset value is filled
    with a fresh folder so that notebooks and tests work out of the box.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="wardstat-scratch-")
    log.warning("spark.checkpoint.dir is unset; using %s for this local session", local)
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared scratch root."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed it,
    unlike a cached or locally checkpointed copy.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)
