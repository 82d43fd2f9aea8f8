"""Yearly aggregates with HyperLogLog sketches, for estimating distinct scorers without rescanning the goals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    xxhash64,
)

from tallyworks.football.matches import filter_valid_dates
from tallyworks.football.scorers import filter_credited_goals
from tallyworks.sources.outputs import create_overwrite_writer

SUMMARY_SCHEMA = "match_year int, goals bigint, players binary"

# 2^14 HyperLogLog registers: at most 16 KB per year, for a standard error under 1%.
_HLL_PRECISION = 14


def write_yearly_summaries(goals: DataFrame, path: str) -> None:
    """Write one row per year with the credited goal count and a HyperLogLog sketch of the scorers."""
    player_hash = xxhash64("team", "scorer")
    summaries = (
        filter_valid_dates(filter_credited_goals(goals))
        .filter(col("team").isNotNull() & col("scorer").isNotNull())
        .groupBy(F.year("match_date").alias("match_year"))
        .agg(
            count("*").alias("goals"),
            hll_sketch_agg(player_hash, _HLL_PRECISION).alias("players"),
        )
    )
    create_overwrite_writer(summaries, path).parquet(path)


def estimate_scorers_from_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Return exact goal counts and approximate distinct scorer counts by ``year``, ``decade`` and ``all`` time."""
    year = col("match_year")
    start_years = {
        "year": year,
        "decade": year - year % 10,
        "all": lit(None).cast("int"),
    }
    periods = [
        struct(lit(kind).alias("period_kind"), start_year.alias("first_year"))
        for kind, start_year in start_years.items()
    ]
    approx_scorer_count = hll_sketch_estimate(hll_union_agg("players"))
    return (
        spark.read.schema(SUMMARY_SCHEMA)
        .parquet(path)
        .select(inline(array(*periods)), "goals", "players")
        .groupBy("period_kind", "first_year")
        .agg(F.sum("goals").alias("goals"), approx_scorer_count.alias("scorers"))
    )
