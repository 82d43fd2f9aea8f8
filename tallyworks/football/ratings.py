"""Team ratings adjusted for opponent strength."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lead, lit

from tallyworks.football.matches import (
    filter_completed_matches,
    filter_valid_dates,
    is_draw,
    is_loss,
    explode_team_appearances,
    is_win,
)
from tallyworks.football.records import pairing_totals
from tallyworks.operators.graph import Network, pagerank
from tallyworks.operators.joins import Lookup
from tallyworks.plans.lineage import checkpoint, materialize, create_scratch_dir

# A lead of this many Elo points makes a team ten times as likely to win as to lose.
ELO_SCALE = 400

_ITERATIONS_PER_CHECKPOINT = 5


def opponent_adjusted_goal_difference(
    matches: DataFrame, iterations: int = 20, prior_matches: float = 5
) -> DataFrame:
    """Compute each team's ``rating`` as its goal difference per match plus its opponents' average rating.

    Ratings start at 0 and are updated synchronously in each iteration. ``prior_matches`` adds virtual
    draws against an average team, which shrinks the ratings of teams with few matches towards 0.
    """
    pairings = materialize(pairing_totals(filter_completed_matches(matches)))
    ratings = checkpoint(
        pairings.select(col("team").alias("node"), lit(0.0).alias("rating")).distinct()
    )
    played = F.sum("played")
    goal_diff = F.sum("goal_diff")
    rating = (goal_diff + F.sum(col("played") * col("rating"))) / (
        played + prior_matches
    )
    agg_exprs = (
        played.alias("played"),
        goal_diff.alias("goal_diff"),
        rating.alias("rating"),
    )

    with Network(
        pairings.withColumnsRenamed({"opponent": "source", "team": "target"}), ratings
    ) as graph:
        for remaining in reversed(range(iterations)):
            messages = graph.send(ratings.select("node", "rating"))
            ratings = messages.groupBy(col("target").alias("node")).agg(*agg_exprs)
            if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                ratings = checkpoint(ratings)
    return ratings.withColumnRenamed("node", "team")


def team_pagerank(
    matches: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each team's PageRank ``score`` using loser-to-winner edges weighted by number of defeats."""
    edges = (
        explode_team_appearances(filter_completed_matches(matches))
        .groupBy(col("team").alias("source"), col("opponent").alias("target"))
        .agg(count_if(is_loss()).alias("weight"))
    )
    return pagerank(edges, damping, iterations).withColumnRenamed("node", "team")


def team_elo_ratings(
    matches: DataFrame, initial_rating: float = 1500, k_factor: float = 80
) -> DataFrame:
    """Compute each team's Elo ``rating`` at the end of every year in which it played.

    Each year is one batch update from the start-of-year ratings: a team gains ``k_factor`` times the mean
    difference between its actual score (1, 0.5 or 0) and its expected score. This takes one distributed step
    per year, which reads only that year's pairings and appends only the teams that played to the ratings table.
    """
    spark = matches.sparkSession
    ratings_path = create_scratch_dir(matches.sparkSession)
    pairings = _aggregate_pairings_by_year(matches)

    def read_ratings() -> DataFrame:
        schema = (
            "team string, year string, next_year string, played bigint, rating double"
        )
        return spark.read.schema(schema).parquet(ratings_path)

    team_rating, opponent_rating = (
        coalesce(name, lit(float(initial_rating)))
        for name in ("rating", "other_rating")
    )
    expected_score = col("played") / (
        1 + F.pow(10, (opponent_rating - team_rating) / ELO_SCALE)
    )
    mean_residual = F.sum(col("result") - expected_score) / F.sum("played")
    agg_exprs = F.sum("played").alias("played"), (
        F.max(team_rating) + k_factor * mean_residual
    ).alias("rating")
    for year in sorted(
        (year for (year,) in pairings.select("year").distinct().collect()), key=int
    ):
        rating_lookup = Lookup(
            read_ratings().filter(col("next_year") == year).select("team", "rating"),
            ["team"],
            stored=True,
        )
        rated_pairings = rating_lookup.attach_each(
            pairings.filter(col("year") == year), {"": ["team"], "other_": ["opponent"]}
        )
        rated_pairings.groupBy("team", "year", "next_year").agg(*agg_exprs).write.mode(
            "append"
        ).parquet(ratings_path)
    return read_ratings().select(
        "team", col("year").cast("int").alias("match_year"), "played", "rating"
    )


def _aggregate_pairings_by_year(matches: DataFrame) -> DataFrame:
    """Aggregate match counts and results per year, team and opponent.

    ``next_year`` is the team's next active year, which starts from this year's rating.
    """
    pairings = materialize(
        explode_team_appearances(filter_valid_dates(filter_completed_matches(matches)))
        .groupBy(F.year("match_date").alias("year"), "team", "opponent")
        .agg(
            count("*").alias("played"),
            (count_if(is_win()) + count_if(is_draw()) / 2).alias("result"),
        )
    )
    next_year = lead("year").over(Window.partitionBy("team").orderBy("year"))
    next_year_lookup = Lookup(
        pairings.select("team", "year").distinct().withColumn("next_year", next_year),
        ["team", "year"],
    )
    # Spark inlines numeric literals in generated code, but not strings. Cast the years to strings
    # so that every yearly step reuses the same compiled code.
    with_string_years = next_year_lookup.attach(pairings).withColumns(
        {name: col(name).cast("string") for name in ("year", "next_year")}
    )
    return materialize(with_string_years.sortWithinPartitions("year"))
