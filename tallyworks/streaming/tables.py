"""Current-state table for streaming aggregations."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by

from tallyworks.sources.filesystem import Folder
from tallyworks.sources.logs import MergeOnReadTable
from tallyworks.sources.snapshots import SnapshotTable, build_hash_partition_expr


class CurrentTable(MergeOnReadTable):
    """A merge-on-read table with one current row per key, stored in a stream's output directory."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        metadata = json.loads(Folder(spark, path).read_text("table.json"))
        self._keys = metadata["keys"]
        self._additive = metadata["additive"]

    @classmethod
    def open_or_create(
        cls,
        template_df: DataFrame,
        path: str,
        keys: Sequence[str],
        additive: bool,
        num_partitions: int,
    ) -> "CurrentTable":
        """Open the table at ``path``, creating it with the schema of ``template_df`` if needed.

        A change replaces the row for its key, or is added to that row's values if ``additive`` is true.
        """
        spark = template_df.sparkSession
        folder = Folder(spark, path)
        if not folder.holds("table.json"):
            SnapshotTable(
                spark,
                f"{path}/snapshot",
                build_hash_partition_expr(keys, num_partitions),
            ).create_empty(template_df.schema)
            folder.publish_text(
                "table.json", json.dumps({"keys": list(keys), "additive": additive})
            )
        return cls(spark, path)

    def _fold(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        value_columns = [name for name in snapshot.columns if name not in self._keys]
        agg_exprs = [
            (F.sum(name) if self._additive else max_by(name, "batch")).alias(name)
            for name in value_columns
        ]
        versions = snapshot.withColumn("batch", lit(-1)).unionByName(changes)
        return versions.groupBy(*self._keys).agg(*agg_exprs).select(snapshot.columns)
