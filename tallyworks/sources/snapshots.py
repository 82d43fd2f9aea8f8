"""A Parquet table with atomic partition overwrites.

Spark cannot safely overwrite a directory that the same job reads, and an interrupted overwrite loses
data. Each update therefore writes its changed partitions to a new directory, then commits a versioned
manifest mapping every partition to its current directory. Until the manifest appears, readers and
restarted jobs see the previous snapshot. A single writer is assumed, and no files are ever deleted.
"""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StructType

from tallyworks.sources.filesystem import Folder

_PARTITION_COLUMN = "table_part"


def build_hash_partition_expr(columns: Sequence[str], num_partitions: int) -> str:
    """Build a SQL expression that hashes ``columns`` into ``num_partitions`` partitions."""
    return f"pmod(xxhash64({', '.join(columns)}), {num_partitions})"


class SnapshotTable:
    """A versioned, partitioned Parquet table stored at ``path``.

    ``part_rule`` is a SQL expression over the key columns that maps each row to one of a bounded set of
    integer partition IDs. It only applies to a new table; an existing table keeps its stored expression.
    """

    def __init__(self, spark: SparkSession, path: str, part_rule: str = "0"):
        self.path = str(path)
        self._spark = spark
        self._manifests = Folder(spark, f"{path}/manifests")
        self._manifest = {
            "version": 0,
            "part_rule": part_rule,
            "parts": {},
            "batch_id": None,
        }
        if manifest_names := self._manifests.names("*.json"):
            self._manifest = json.loads(self._manifests.read_text(manifest_names[-1]))

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self._manifest["version"] > 0

    @property
    def batch_id(self) -> int | None:
        """The micro-batch ID of the latest commit, or None if it did not come from a stream."""
        return self._manifest["batch_id"]

    @property
    def schema(self) -> StructType:
        """The schema of the stored table."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return StructType.fromJson(self._manifest["schema"])

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._scan(list(self._manifest["parts"].values()))

    def read_parts_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` belong to."""
        partitions = df.select(self._part()).distinct().collect()
        partition_dirs = self._manifest["parts"]
        return self._scan(
            [
                partition_dirs[partition]
                for (partition,) in partitions
                if partition in partition_dirs
            ]
        )

    def create_empty(self, schema: StructType) -> None:
        """Create an empty table so that it can be read before its first update."""
        self._commit(schema, {}, None)

    def replace_parts(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        version_dir = f"data/{self._manifest['version'] + 1:012d}-{uuid.uuid4().hex}"
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, self._part()).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.path}/{version_dir}"
        )
        written_dirs = Folder(self._spark, f"{self.path}/{version_dir}").names(
            f"{_PARTITION_COLUMN}=*"
        )
        self._commit(
            df.schema,
            {name.partition("=")[2]: f"{version_dir}/{name}" for name in written_dirs},
            batch_id,
        )

    def superseded_folders(self) -> list[str]:
        """List the data directories that are no longer referenced, for a retention job to delete."""
        active_dirs = set(self._manifest["parts"].values())
        return [
            f"{self.path}/data/{version_dir}/{partition_dir}"
            for version_dir in Folder(self._spark, f"{self.path}/data").names()
            if int(version_dir.partition("-")[0]) <= self._manifest["version"]
            for partition_dir in Folder(
                self._spark, f"{self.path}/data/{version_dir}"
            ).names(f"{_PARTITION_COLUMN}=*")
            if f"data/{version_dir}/{partition_dir}" not in active_dirs
        ]

    def _commit(
        self,
        schema: StructType,
        changed_partitions: dict[str, str],
        batch_id: int | None,
    ) -> None:
        manifest = self._manifest | {
            "version": self._manifest["version"] + 1,
            "schema": schema.jsonValue(),
            "parts": self._manifest["parts"] | changed_partitions,
            "batch_id": batch_id,
        }
        self._manifests.publish_text(
            f"{manifest['version']:012d}.json", json.dumps(manifest)
        )
        self._manifest = manifest

    def _part(self) -> Column:
        return coalesce(expr(self._manifest["part_rule"]).cast("string"), lit("none"))

    def _scan(self, folders: list[str]) -> DataFrame:
        return self._spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )
