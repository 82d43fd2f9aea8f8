"""Materialization and checkpointing of intermediate results so that they survive executor loss.

All data is written under the shared directory set by ``spark.checkpoint.dir``.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks import settings
from tallyworks.plans.sizing import is_small_input
from tallyworks.sources.filesystem import Folder

# Without this setting, shuffle files stay on the executors until garbage collection triggers their cleanup.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyworks-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that lasts until the application ends."""
    return Folder(spark, get_shared_dir(spark)).make_temporary_child()


def materialize(df: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a scan of that table.

    Unlike a checkpoint, this allows downstream column pruning and gives the planner accurate size statistics.
    Upstream shuffle files are released immediately. ``read_as`` optionally sets a read schema whose types have
    the same physical representation.
    """
    spark = df.sparkSession
    path = create_scratch_dir(spark)
    with settings.unless_set(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.mode("append").parquet(path)
    return spark.read.schema(read_as or df.schema).parquet(path)


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless its input is small enough that recomputing it is cheaper."""
    return df if is_small_input(df) else materialize(df)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint, which is cheaper than ``materialize`` if all columns are read."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = get_shared_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` for the duration of the block and unpersist it on exit.

    Lineage is preserved, so partitions lost with an executor are recomputed.
    """
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()
