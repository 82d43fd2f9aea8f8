"""A persisted table that supports upserts at a cost proportional to the incoming batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from tallyworks.operators.joins import Lookup
from tallyworks.operators.leaders import get_first_per_group
from tallyworks.sources.logs import MergeOnReadTable
from tallyworks.sources.snapshots import SnapshotTable


class UpsertTable(MergeOnReadTable):
    """A table at ``path``, initialized from ``initial_df`` plus a ``line_id`` column if it does not exist.

    The change with the highest ``line_id`` replaces all rows with the same ``keys``. Initial rows have a null
    ``line_id``, so any change supersedes them. New changes are compared with previously merged ones, so merges
    are idempotent and may be applied out of order.
    """

    def __init__(
        self, initial_df: DataFrame, path: str, keys: Sequence[str], part_rule: str
    ):
        snapshot = SnapshotTable(initial_df.sparkSession, f"{path}/snapshot", part_rule)
        if not snapshot.exists:
            snapshot.replace_parts(
                initial_df.withColumn("line_id", lit(None).cast("bigint"))
            )
        super().__init__(initial_df.sparkSession, path)
        self._keys = list(keys)

    def merge(self, changes: DataFrame) -> None:
        """Append the latest change for each key to the change log."""
        self.apply(self._winners(changes), self._unfolded_batches().stop)

    def _winners(self, changes: DataFrame) -> DataFrame:
        return get_first_per_group(changes, self._keys, [desc("line_id")])

    def _fold(self, existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        changed_keys = Lookup(changes.select(self._keys).distinct(), self._keys)
        candidates = changed_keys.known(
            existing_df.dropna(subset="line_id")
        ).unionByName(changes.drop("batch"))
        return changed_keys.unknown(existing_df).unionByName(self._winners(candidates))
