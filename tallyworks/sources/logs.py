"""Tables written in numbered batches. Writes are idempotent, so a batch can be replayed after a restart."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tallyworks.plans.sizing import estimate_input_bytes
from tallyworks.sources.filesystem import Folder
from tallyworks.sources.outputs import COMPLETE_MARKER
from tallyworks.sources.snapshots import SnapshotTable

# Compact pending changes into the snapshot once they exceed this fraction of its size or reach this many batches.
_COMPACTION_RATIO = 0.1
_COMPACTION_BATCHES = 100


class BatchLog:
    """An append-only Parquet table with one directory per batch. A batch is visible only once committed."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark, self._schema = spark, schema
        self._folder = Folder(spark, path)

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it has already been committed."""
        if self.holds(batch_id):
            # A replayed micro-batch must still be executed so that Spark commits the stream's state.
            batch_df.write.format("noop").mode("append").save()
            return
        batch_df.write.parquet(self._path(batch_id), mode="overwrite")
        self._folder.touch(f"batch={batch_id}/{COMPLETE_MARKER}")

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._folder.holds(f"batch={batch_id}/{COMPLETE_MARKER}")

    def batches_from(self, start_batch_id: int) -> range:
        """Return the committed batch IDs starting at ``start_batch_id``. IDs are assumed to be contiguous."""
        end_batch_id = start_batch_id
        while self.holds(end_batch_id):
            end_batch_id += 1
        return range(start_batch_id, end_batch_id)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, defaulting to all committed batches from the oldest one retained."""
        if batch_ids is None:
            retained_ids = (
                int(name.partition("=")[2]) for name in self._folder.names("batch=*")
            )
            batch_ids = self.batches_from(min(retained_ids, default=0))
        return self.read_numbered(batch_ids).drop("batch")

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including each row's batch ID in the ``batch`` column."""
        schema = StructType([*self._schema, StructField("batch", LongType())])
        reader = self._spark.read.schema(schema)
        if batch_ids:
            reader = reader.option("basePath", self._folder.path)
        return reader.parquet(*map(self._path, batch_ids)).select(schema.fieldNames())

    def _path(self, batch_id: int) -> str:
        return f"{self._folder.path}/batch={batch_id}"


class MergeOnReadTable(ABC):
    """A table stored as a base ``snapshot`` and a log of subsequent ``changes``.

    To avoid rewriting a large table on every batch, each batch only appends its changes to the log. Changes
    are merged at read time and compacted into the snapshot once enough have accumulated.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._snapshot = SnapshotTable(spark, f"{path}/snapshot")
        self._changes = BatchLog(spark, f"{path}/changes", self._snapshot.schema)

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Log a batch of changes and compact if needed. The batch must have at most one row per key."""
        self._changes.append(changes_df, batch_id)
        batch_ids = self._unfolded_batches()
        pending_df = self._changes.read_numbered(batch_ids)
        exceeds_ratio = estimate_input_bytes(
            pending_df
        ) > _COMPACTION_RATIO * estimate_input_bytes(self._snapshot.read())
        if exceeds_ratio or len(batch_ids) >= _COMPACTION_BATCHES:
            self._snapshot.replace_parts(
                self._fold(self._snapshot.read_parts_of(pending_df), pending_df),
                batch_ids[-1],
            )

    def read(self) -> DataFrame:
        """Read the snapshot with any pending changes merged in."""
        snapshot_df = self._snapshot.read()
        batch_ids = self._unfolded_batches()
        return (
            self._fold(snapshot_df, self._changes.read_numbered(batch_ids))
            if batch_ids
            else snapshot_df
        )

    def _unfolded_batches(self) -> range:
        last_compacted_id = self._snapshot.batch_id
        return self._changes.batches_from(
            0 if last_compacted_id is None else last_compacted_id + 1
        )

    @abstractmethod
    def _fold(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge ``changes_df`` into ``snapshot_df``. The changes have the same columns plus ``batch``."""
