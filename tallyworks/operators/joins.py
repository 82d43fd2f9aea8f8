"""Skew-resistant equi-joins for data where a single key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both inputs come directly from a shuffle and
the skew is on a splittable side. That excludes joining rows to their own aggregate, full outer joins
and the nullable side of an outer join, so these operators salt hot keys explicitly.
"""

from collections.abc import Callable, Mapping, Sequence
from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyworks import settings
from tallyworks.plans.lineage import materialize, materialize_if_needed
from tallyworks.plans.sizing import fits_broadcast, is_small_input

# Maximum number of hot keys to inline in the query plan. Larger sets are materialized as a table.
_MAX_INLINE_HOT_KEYS = 1000

_SAMPLED_ROWS_PER_SALT = 100

Transform = Callable[[DataFrame], DataFrame]


class HotKeys:
    """The keys with too many rows for one task, and the number of salt buckets for each.

    Hot keys are detected by sampling, which affects only how work is distributed. Salts are stored in
    ``piece_column`` and start at 1 for hot keys; all other keys get salt 0. Each bucket holds about
    ``rows_per_salt`` rows, which defaults to the session's per-key row limit.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        piece_column: str = "_piece",
        rows_per_salt: int | None = None,
    ):
        self.keys = list(keys)
        self.piece_column = piece_column
        rows_per_salt = rows_per_salt or settings.get_task_rows(df.sparkSession)
        self._pieces = (
            None
            if is_small_input(df)
            else _estimate_salt_counts(df, keys, rows_per_salt)
        )

    def __bool__(self) -> bool:
        return self._pieces is not None

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt is derived from the row and its input partition, so duplicate rows are also spread out
        and a retried task assigns the same salts regardless of row order.
        """
        hashed_df = (
            df.withColumn(
                "_salt", xxhash64(*_get_hashable_columns(df), spark_partition_id())
            )
            if self
            else df
        )
        salt = coalesce(pmod("_salt", "_pieces").cast("int") + 1, lit(0))
        return self._with_piece(hashed_df, salt).drop("_salt")

    def replicate(self, df: DataFrame, null_keys: bool = False) -> DataFrame:
        """Replicate each row once per salt of its key. Keys containing nulls are replicated only with ``null_keys``."""
        is_hot = col("_pieces").isNotNull()
        if not null_keys:
            for key in self.keys:
                is_hot &= col(key).isNotNull()
        salts = when(is_hot, sequence(lit(1), col("_pieces"))).otherwise(array(lit(0)))
        return self._with_piece(df, explode(salts))

    def treat_apart(
        self, df: DataFrame, default_transform: Transform, hot_transform: Transform
    ) -> DataFrame:
        """Apply ``hot_transform`` to hot-key rows and the cheaper, equivalent ``default_transform`` to the rest."""
        if not self:
            return default_transform(df)
        flagged_df = self._with_piece(df, col("_pieces"))
        is_hot = col(self.piece_column).isNotNull()
        regular_df, hot_df = (
            flagged_df.filter(condition).select(df.columns)
            for condition in (~is_hot, is_hot)
        )
        return default_transform(regular_df).unionByName(hot_transform(hot_df))

    def _with_piece(self, df: DataFrame, salt: Column) -> DataFrame:
        if not self:
            return df.withColumn(self.piece_column, lit(0))
        joined_df = df.join(self._pieces, struct(*self.keys) == col("_hot_key"), "left")
        return joined_df.select(*df.columns, salt.alias(self.piece_column))


def _get_hashable_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]


def _estimate_salt_counts(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame | None:
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
    hot_keys_df = (
        df.sample(fraction, seed=0)
        .groupBy(struct(*keys).alias("_hot_key"))
        .agg(ceil(count("*") / (rows_per_salt * fraction)).cast("int").alias("_pieces"))
        .filter(col("_pieces") > 1)
    )
    # Collect or materialize the result so that both sides of a join see the same hot keys and salt counts.
    collected = hot_keys_df.limit(_MAX_INLINE_HOT_KEYS + 1).toArrow()
    if collected.num_rows <= _MAX_INLINE_HOT_KEYS:
        return (
            broadcast(df.sparkSession.createDataFrame(collected, hot_keys_df.schema))
            if collected.num_rows
            else None
        )
    materialized_df = materialize(hot_keys_df)
    # Without a broadcast, this table is used in a plain left join, where AQE can handle the skew.
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``left.join(right, keys, how)`` with hot keys salted. Supports inner, left, right and full joins.

    Either side may be skewed. A key that is hot on both sides is joined on every combination of salts.
    Both inputs are sampled first, so they should be scans or otherwise cheap to read twice.
    """
    hot_left = HotKeys(left, keys, "_left_piece")
    hot_right = HotKeys(right, keys, "_right_piece")
    if not hot_left and not hot_right:
        return left.join(right, list(keys), how)

    salted_left = hot_right.replicate(hot_left.split(left)).withColumn(
        "_has_left", lit(True)
    )
    salted_right = hot_left.replicate(hot_right.split(right)).withColumn(
        "_has_right", lit(True)
    )
    joined_df = salted_left.join(
        salted_right, [*keys, "_left_piece", "_right_piece"], how
    )
    # Drop unmatched replicas: a hot key is known to exist on its side, so the row matched under another salt.
    return (
        joined_df.filter((col("_left_piece") == 0) | col("_has_left").isNotNull())
        .filter((col("_right_piece") == 0) | col("_has_right").isNotNull())
        .drop("_left_piece", "_right_piece", "_has_left", "_has_right")
    )


class Lookup:
    """A lookup table with one row per key, for null-safe many-to-one joins.

    The table is materialized if needed, unless ``stored`` indicates that it already is, and then measured.
    If it fits the broadcast limit, it is broadcast to avoid a shuffle. Otherwise a shuffle join is used,
    with the input's hot keys salted. If both inputs are small, Spark chooses the join strategy.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], stored: bool = False):
        self.table = table if stored else materialize_if_needed(table)
        self.keys = list(keys)

    def by(self, keys: Sequence[str]) -> "Lookup":
        """Return a lookup on the same table with a different unique key."""
        rekeyed = copy(self)
        rekeyed.keys = list(keys)
        return rekeyed

    def attach(
        self, df: DataFrame, on: Sequence[str] | None = None, prefix: str = ""
    ) -> DataFrame:
        """Left join the table's non-key columns onto ``df``, prefixed with ``prefix``. Unmatched rows get nulls.

        ``on`` names the join keys in ``df`` when they differ from the table's.
        """
        return self.attach_each(df, {prefix: on or self.keys})

    def attach_each(
        self, df: DataFrame, keys_by_prefix: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Look up multiple keys per row, such as both sides of a match, each with its own column prefix."""
        enriched_df = df
        for prefix, on in keys_by_prefix.items():
            value_columns = [
                col(name).alias(prefix + name)
                for name in self.table.columns
                if name not in self.keys
            ]
            enriched_df = self._join(enriched_df, on, value_columns, "left", sampled=df)
        return enriched_df

    def known(self, df: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return the rows whose key is in the table (left semi join)."""
        return self._join(df, on or self.keys, [], "left_semi", sampled=df)

    def unknown(self, df: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return the rows whose key is not in the table (left anti join)."""
        return self._join(df, on or self.keys, [], "left_anti", sampled=df)

    @cached_property
    def _fits_broadcast(self) -> bool:
        return fits_broadcast(self.table)

    def _join(
        self,
        df: DataFrame,
        on: Sequence[str],
        value_columns: list[Column],
        how: str,
        sampled: DataFrame,
    ) -> DataFrame:
        key_mapping = dict(zip(self.keys, on, strict=True))
        if any(
            self.table.schema[key].dataType != df.schema[name].dataType
            for key, name in key_mapping.items()
        ):
            raise TypeError(
                f"The columns {list(on)} must have the types of the lookup's keys {self.keys}"
            )
        lookup_df = self.table.select(
            *(col(key).alias(name) for key, name in key_mapping.items()), *value_columns
        )
        if is_small_input(df) and is_small_input(lookup_df):
            return _null_safe_join(df, lookup_df, on, how)
        if self._fits_broadcast:
            return _null_safe_join(df, broadcast(lookup_df), on, how)
        hot_keys = HotKeys(sampled, on)
        replicated_df = hot_keys.replicate(lookup_df, null_keys=True).hint("merge")
        return _null_safe_join(
            hot_keys.split(df), replicated_df, [*on, "_piece"], how
        ).drop("_piece")


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in keys}
    # The hash comparison is logically redundant, but sorting by hash first avoids most string comparisons.
    conditions = [xxhash64(*keys) == xxhash64(*right_keys.values())]
    conditions += [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def build_aggregate_lookup(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> Lookup:
    """Build a lookup of per-group aggregates. Unlike a window, it avoids shuffling a whole group to one task."""
    return Lookup(df.groupBy(*keys).agg(*aggregates), keys)
