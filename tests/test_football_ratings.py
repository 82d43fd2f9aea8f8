"""Test ratings, win chains and connected components against pure Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col

from tallyworks.football import network, queries, ratings, sql
from tallyworks.football.outcome_model import match_outcome_model
from tallyworks.football.summaries import (
    estimate_scorers_from_summaries,
    write_yearly_summaries,
)
from tallyworks.sources.schemas import GOALSCORERS, MATCH_RESULTS
from tallyworks.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_table_df,
    read_records,
    read_rows_in_file_order,
    parse_iso_date,
)


def iter_valid_matches(data_dir):
    for row in read_records(data_dir, MATCH_RESULTS):
        match_date, home, away, home_score, away_score, *_ = row.values()
        if home is not None and away is not None and home != away:
            margin = (
                None if None in (home_score, away_score) else home_score - away_score
            )
            yield parse_iso_date(match_date), home, away, margin


def iter_team_results(data_dir):
    for match_date, home, away, margin in iter_valid_matches(data_dir):
        if margin is not None:
            yield from [
                (match_date, home, away, margin),
                (match_date, away, home, -margin),
            ]


def outcome_index(margin: int) -> int:
    return 0 if margin > 0 else 1 if margin == 0 else 2


def test_elo_ratings(spark, data_dir):
    results_by_year = defaultdict(list)
    for match_date, *team_result in iter_team_results(data_dir):
        if match_date:
            results_by_year[match_date.year].append(team_result)
    team_ratings = defaultdict(lambda: 1500.0)
    expected = []
    for year in sorted(results_by_year):
        residuals_by_team = defaultdict(list)
        for team, opponent, margin in results_by_year[year]:
            expected_score = 1 / (
                1 + 10 ** ((team_ratings[opponent] - team_ratings[team]) / 400)
            )
            residuals_by_team[team].append(
                (1, 0.5, 0)[outcome_index(margin)] - expected_score
            )
        for team, residuals in residuals_by_team.items():
            team_ratings[team] += 80 * sum(residuals) / len(residuals)
            expected.append((team, year, len(residuals), team_ratings[team]))
    result_df = queries.team_elo_ratings(spark, data_dir)
    assert_same_rows(result_df, expected)
    assert_matches_sql(result_df, data_dir, sql.TEAM_ELO_RATINGS)


def test_win_chains(spark, data_dir):
    team_results = list(iter_team_results(data_dir))
    wins = sorted(
        {(team, opponent) for _, team, opponent, margin in team_results if margin > 0}
    )
    teams = {team for _, team, _, _ in team_results}
    shortest_paths = {"Serbia": (0, None)}
    for distance in range(len(teams)):
        for winner, loser in wins:
            if winner in shortest_paths and shortest_paths[winner][0] == distance:
                shortest_paths.setdefault(loser, (distance + 1, winner))
    expected = [(team, *shortest_paths.get(team, (None, None))) for team in teams]
    result_df = queries.win_chain_distance(spark, data_dir)
    assert_same_rows(result_df, expected)
    assert_matches_sql(result_df, data_dir, sql.WIN_CHAIN_DISTANCE)


def assert_ratings_follow_tiers(spark, num_tiers: int):
    """Check win chain distances when each team beats all teams in the next tier and the last tier beats the first."""
    tiers = [["Start"], *([f"B{tier}", f"A{tier}"] for tier in range(1, num_tiers + 1))]
    wins = [
        pair
        for winners, losers in pairwise([*tiers, tiers[0]])
        for pair in product(winners, losers)
    ]
    matches_df = create_table_df(
        spark, MATCH_RESULTS, [("NA", *pair, 1, 0) for pair in wins]
    )
    expected = [
        (team, tier, min(tiers[tier - 1]))
        for tier in range(1, num_tiers + 1)
        for team in tiers[tier]
    ]
    assert_same_rows(
        network.win_chain_distance(matches_df, "Start"), [("Start", 0, None), *expected]
    )


@pytest.mark.parametrize("rungs", [8, 25])
def test_win_chain_is_fully_traversed(spark, rungs):
    assert_ratings_follow_tiers(spark, rungs)


def test_win_chain_is_fully_traversed_without_broadcast_joins(spark, at_scale):
    assert_ratings_follow_tiers(spark, 11)


def test_connected_components(spark, data_dir):
    components = []
    for row in read_records(data_dir, MATCH_RESULTS):
        teams = {row["home_team"], row["away_team"]} - {None}
        overlapping = [component for component in components if component & teams]
        components = [
            component for component in components if not component & teams
        ] + [teams.union(*overlapping)]
    expected = [
        (team, min(component), len(component))
        for component in components
        for team in component
    ]
    result_df = queries.connected_team_groups(spark, data_dir)
    assert_same_rows(result_df, expected)
    assert_matches_sql(result_df, data_dir, sql.CONNECTED_TEAM_GROUPS)


def test_long_match_chain_forms_single_component(spark, either_scale):
    teams = [f"T{i:03}" for i in range(60)]
    random.Random(1).shuffle(teams)
    matches_df = create_table_df(
        spark, MATCH_RESULTS, [(None, *pair) for pair in zip(teams, teams[1:])]
    )
    assert_same_rows(
        network.connected_team_groups(matches_df),
        [(team, "T000", 60) for team in teams],
    )


def test_swapping_scores_negates_adjusted_ratings(spark, odd_dir):
    matches_df = read_table(spark, odd_dir, MATCH_RESULTS)
    swapped_df = matches_df.withColumns(
        {"home_score": col("away_score"), "away_score": col("home_score")}
    )
    assert_same_rows(
        ratings.opponent_adjusted_goal_difference(matches_df, iterations=3).select(
            "team", "rating"
        ),
        ratings.opponent_adjusted_goal_difference(swapped_df, iterations=3).select(
            "team", -col("rating")
        ),
    )


def test_outcome_model_predicts_all_holdout_matches_and_beats_baseline(spark, data_dir):
    evaluation = match_outcome_model(read_table(spark, data_dir, MATCH_RESULTS))
    rows = evaluation.result.collect()
    probabilities = {tuple(row[:3]): row[3:] for row in rows}
    dated_matches = [match for match in iter_valid_matches(data_dir) if match[0]]
    assert sorted(row[:3] for row in rows) == sorted(
        {match[:3] for match in dated_matches if match[0].year >= 2015}
    )
    assert all(
        min(probs) > 0 and sum(probs) == pytest.approx(1)
        for probs in probabilities.values()
    )

    labelled_matches = [
        (match[:3], outcome_index(match[3]))
        for match in dated_matches
        if match[3] is not None
    ]
    holdout = [(key, label) for key, label in labelled_matches if key in probabilities]
    if len(holdout) >= 1000:
        train_counts = Counter(
            label for key, label in labelled_matches if key not in probabilities
        )
        model_loss = -sum(
            math.log(probabilities[key][label]) for key, label in holdout
        ) / len(holdout)
        baseline_loss = -sum(
            math.log(train_counts[label] / train_counts.total()) for _, label in holdout
        ) / len(holdout)
        assert model_loss < 0.92 * baseline_loss
        assert_same_rows(evaluation.report, [(len(holdout), model_loss, baseline_loss)])


def test_holdout_scores_do_not_leak_into_outcome_model(spark):
    train_rows = [("2014-12-31", "A", "B", 3, 0), ("2010-01-01", "B", "C", 1, 0)]

    def predict(*score):
        holdout_rows = [
            ("2015-01-01", "A", "B", *score),
            ("2020-01-01", "Unseen", "A", *score),
        ]
        return match_outcome_model(
            create_table_df(spark, MATCH_RESULTS, train_rows + holdout_rows)
        ).result

    assert_same_rows(predict(0, 9), predict(None, None))


def test_estimates_distinct_scorers_from_compact_yearly_summaries(
    spark, data_dir, tmp_path
):
    scorers_by_period = defaultdict(list)
    for goal in read_records(data_dir, GOALSCORERS):
        match_date = parse_iso_date(goal["match_date"])
        player = (goal["team"], goal["scorer"])
        own_goal = goal["own_goal"]
        if (
            match_date
            and None not in player
            and (own_goal is None or own_goal.lower() in ("0", "false"))
        ):
            for period in [
                ("year", match_date.year),
                ("decade", match_date.year // 10 * 10),
                ("all", None),
            ]:
                scorers_by_period[period].append(player)

    write_yearly_summaries(read_table(spark, data_dir, GOALSCORERS), str(tmp_path))
    assert all(
        len(summary["players"]) < 17_000
        for summary in read_rows_in_file_order(tmp_path)
    )
    estimates = estimate_scorers_from_summaries(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*period, len(goals)) for period, goals in scorers_by_period.items()],
    )
    for period_type, first_year, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(scorers_by_period[period_type, first_year])), rel=0.03, abs=1
        )
