"""Data quality checks for results and goals. Reports use the data as is, so these issues affect their output."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    first,
    lit,
    lower,
    struct,
    trim,
    when,
)

from tallyworks.football.matches import (
    MATCH_KEY,
    has_match_key,
    explode_team_appearances,
    parse_match_dates,
)


def reconcile_goals_with_results(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Reconcile the goal record count with the total score for each match in either table.

    ``no_result`` flags goals that the scorer reports drop, and ``repeated_result`` flags goals that they
    count more than once. The tables are unioned and aggregated once to avoid a join.
    """
    score_total = col("home_score").cast("bigint") + col("away_score")
    results = parse_match_dates(matches).select(
        *MATCH_KEY, lit(True).alias("is_result"), score_total.alias("score")
    )
    goal_records = parse_match_dates(goals).select(
        *MATCH_KEY, lit(False).alias("is_result")
    )
    result_count = count_if("is_result")
    match_totals = (
        results.unionByName(goal_records, allowMissingColumns=True)
        .filter(has_match_key())
        .groupBy(*MATCH_KEY)
        .agg(
            result_count.alias("result_rows"),
            count_if(~col("is_result")).alias("goal_rows"),
            when(result_count == 1, F.max("score")).alias("score_total"),
        )
    )
    status = (
        when(col("result_rows") == 0, "no_result")
        .when(col("result_rows") > 1, "repeated_result")
        .when(col("score_total").isNull(), "no_score")
        .when(col("goal_rows") == col("score_total"), "agrees")
        .when(col("goal_rows") == 0, "no_goals")
        .otherwise("differs")
    )
    return match_totals.withColumn("status", status)


def find_conflicting_results(matches: DataFrame) -> DataFrame:
    """Find matches with multiple distinct ``versions`` and flag whether their scores differ."""
    score = struct("home_score", "away_score")
    return (
        parse_match_dates(matches)
        .filter(has_match_key())
        .groupBy(*MATCH_KEY, "home_score", "away_score", "tournament", "country")
        .count()
        .groupBy(*MATCH_KEY)
        .agg(
            F.sum("count").alias("result_rows"),
            count("*").alias("versions"),
            (F.min(score) != F.max(score)).alias("scores_differ"),
        )
        .filter(col("versions") > 1)
    )


def find_team_name_variants(matches: DataFrame) -> DataFrame:
    """Find names that differ from the most frequent spelling (``usual_name``) only in case or surrounding spaces.

    Reports treat each variant as a separate team. Frequency ties are broken by name.
    """
    name_counts = (
        explode_team_appearances(matches)
        .groupBy("team")
        .agg(count("*").alias("appearances"))
    )
    frequency_window = Window.partitionBy(lower(trim("team"))).orderBy(
        desc("appearances"), "team"
    )
    with_canonical_name = name_counts.withColumn(
        "usual_name", first("team").over(frequency_window)
    )
    return with_canonical_name.filter(col("team") != col("usual_name"))
