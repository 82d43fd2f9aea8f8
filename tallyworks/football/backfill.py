"""A scorer totals table partitioned by year, with resumable backfills and per-partition rebuilds."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyworks.football.matches import filter_valid_dates
from tallyworks.football.scorers import scorer_totals
from tallyworks.plans.lineage import cached
from tallyworks.sources.filesystem import Folder
from tallyworks.sources.outputs import COMPLETE_MARKER, create_overwrite_writer


class ScorerTotalsTable:
    """Scorer totals for all tournaments, computed from goals and matches and stored at ``path``."""

    def __init__(self, goals: DataFrame, matches: DataFrame, path: str):
        self._goals = goals
        self._matches = matches
        self._path = str(path)
        self._spark = goals.sparkSession

    def read(self) -> DataFrame:
        """Read the stored totals."""
        schema = scorer_totals(self._goals, self._matches).schema
        paths = [self._path] if Folder(self._spark, self._path).exists() else []
        return (
            self._spark.read.schema(schema).parquet(*paths).select(schema.fieldNames())
        )

    def missing_years(self) -> list[int]:
        """Return the years that have matches but no partition marked as complete."""
        years = (
            filter_valid_dates(self._matches)
            .select(F.year("match_date"))
            .distinct()
            .collect()
        )
        table_dir = Folder(self._spark, self._path)
        return sorted(
            year
            for (year,) in years
            if not table_dir.holds(_completion_marker_path(year))
        )

    def backfill(self, years_per_step: int = 30) -> list[int]:
        """Backfill the missing years in batches and return them. An interruption loses at most one batch."""
        missing = self.missing_years()
        for start in range(0, len(missing), years_per_step):
            self.rebuild(missing[start : start + years_per_step])
        return missing

    def rebuild(self, years: Iterable[int]) -> None:
        """Overwrite the partitions for the given years, leaving all others untouched."""
        years = sorted(set(years))
        if not years:
            return
        totals = scorer_totals(
            _filter_by_years(self._goals, years), _filter_by_years(self._matches, years)
        )
        with cached(totals) as cached_totals:
            # Rebalancing writes one file for a small partition and splits a large one across tasks.
            writer = cached_totals.hint("rebalance", "match_year").write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self._path, mode="overwrite", partitionBy="match_year")
            written_years = {
                year
                for (year,) in cached_totals.select("match_year").distinct().collect()
            }
        table_dir = Folder(self._spark, self._path)
        for year in years:
            if year not in written_years:
                # Dynamic partition overwrite skips years with no goals, which could leave stale rows.
                partition_path = f"{self._path}/match_year={year}"
                create_overwrite_writer(
                    totals.drop("match_year").limit(0), partition_path
                ).parquet(partition_path)
            table_dir.touch(_completion_marker_path(year))


def _completion_marker_path(year: int) -> str:
    return f"match_year={year}/{COMPLETE_MARKER}"


def _filter_by_years(df: DataFrame, years: list[int]) -> DataFrame:
    # Apply the range to the raw column (date or ISO string) to allow predicate pushdown.
    in_range = col("match_date").between(
        f"{years[0]:04d}-01-01", f"{years[-1]:04d}-12-31"
    )
    return filter_valid_dates(df.filter(in_range)).filter(
        F.year("match_date").isin(years)
    )
