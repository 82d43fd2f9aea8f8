"""Graph analyses of teams: connected components over matches and shortest paths over wins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tallyworks.football.matches import (
    DEFAULT_TEAM,
    filter_completed_matches,
    explode_team_appearances,
    get_distinct_teams,
    is_win,
)
from tallyworks.operators.graph import connected_components, shortest_paths
from tallyworks.operators.joins import build_aggregate_lookup
from tallyworks.plans.lineage import materialize


def win_chain_distance(matches: DataFrame, team: str = DEFAULT_TEAM) -> DataFrame:
    """Return each team's shortest-path distance from ``team`` and its predecessor in the winner-to-loser graph.

    Both are null for unreachable teams.
    """
    completed_matches = filter_completed_matches(matches)
    wins = explode_team_appearances(completed_matches).filter(is_win())
    edges = wins.select(
        col("team").alias("source"), col("opponent").alias("target")
    ).distinct()
    paths = shortest_paths(materialize(edges), team).toDF(
        "team", "chain_length", "beaten_by"
    )
    return get_distinct_teams(completed_matches).join(paths, "team", "left")


def connected_team_groups(matches: DataFrame) -> DataFrame:
    """Return each team's connected component in the match graph, named after its first team in sort order.

    Ratings are comparable only within a component.
    """
    # A row with only one non-null team becomes a self-loop, so that team still appears in the graph.
    edges = matches.select(
        coalesce("home_team", "away_team").alias("source"),
        coalesce("away_team", "home_team").alias("target"),
    ).dropna()
    members = connected_components(edges).withColumnRenamed("node", "team")
    agg_exprs = F.min("team").alias("group_name"), count("*").alias("group_size")
    return (
        build_aggregate_lookup(members, ["component"], *agg_exprs)
        .attach(members)
        .drop("component")
    )
