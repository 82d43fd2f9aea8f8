"""Test the business rules of the football reports on datasets small enough to verify by hand."""

from datetime import date

from tallyworks.football import records, scorers, spells
from tallyworks.football.matches import Competition
from tallyworks.sources.schemas import GOALSCORERS, MATCH_RESULTS
from tallyworks.sources.tables import read_table
from tests.support import assert_same_rows, create_table_df, collect_tuples

FINAL = ("2002-06-30", "A", "B")
SEMI_FINAL = ("2002-06-25", "A", "C")


def make_goal_rows(match_key, **goals_by_scorer):
    return [
        (*match_key, "A", scorer, "FALSE")
        for scorer, goals in goals_by_scorer.items()
        for _ in range(goals)
    ]


def test_null_score_counts_as_zero_and_single_opponent_is_best_and_worst(spark):
    matches_df = create_table_df(spark, MATCH_RESULTS, [("NA", "Serbia", "A", None, 2)])
    assert_same_rows(
        records.best_and_worst_opponents(matches_df),
        [("best", "A", -2), ("worst", "A", -2)],
    )
    assert collect_tuples(records.goal_difference_by_opponent(matches_df, "A")) == [
        ("Serbia", 2)
    ]
    assert records.best_and_worst_opponents(matches_df, "Nobody").isEmpty()


def test_duplicate_match_does_not_create_false_hat_trick(spark):
    goals_df = create_table_df(spark, GOALSCORERS, make_goal_rows(FINAL, Ana=2))
    matches_df = create_table_df(
        spark, MATCH_RESULTS, [(*FINAL, 2, 0, "UEFA Euro", "Host")] * 2
    )
    assert collect_tuples(
        scorers.scorer_goals_per_match(goals_df, matches_df).select("goals")
    ) == [(2,), (2,)]
    assert scorers.hat_tricks(goals_df, matches_df).isEmpty()


def test_hat_tricks_exclude_qualifiers_and_sort_by_date_and_scorer(spark):
    qualifier = ("2001-01-01", "A", "D")
    goal_rows = (
        make_goal_rows(FINAL, Bo=3, Ana=4)
        + make_goal_rows(SEMI_FINAL, Cy=3)
        + make_goal_rows(qualifier, Di=3)
    )
    match_rows = [
        (*FINAL, 7, 0, "UEFA Euro"),
        (*SEMI_FINAL, 3, 0, "uefa euro"),
        (*qualifier, 3, 0, "UEFA Euro qualification"),
    ]
    goals_df = create_table_df(spark, GOALSCORERS, goal_rows)
    matches_df = create_table_df(spark, MATCH_RESULTS, match_rows)
    assert [
        row.scorer for row in scorers.hat_tricks(goals_df, matches_df).collect()
    ] == ["Cy", "Ana", "Bo"]
    assert (
        scorers.hat_tricks(
            goals_df, matches_df, Competition("euro", exclude=None)
        ).count()
        == 4
    )


def test_top_scorers_breaks_ties_by_name_unless_keep_ties_is_set(spark):
    goals_df = create_table_df(
        spark, GOALSCORERS, make_goal_rows(FINAL, Cy=4, Bo=5, Ana=5)
    )
    matches_df = create_table_df(
        spark, MATCH_RESULTS, [(*FINAL, 14, 0, "FIFA World Cup", "Host")]
    )

    def get_ranks(**kwargs):
        return collect_tuples(
            scorers.top_scorers(goals_df, matches_df, **kwargs).select(
                "scorer", "scorer_rank"
            )
        )

    assert get_ranks() == [("Ana", 1), ("Bo", 2)]
    assert get_ranks(keep_ties=True) == [("Ana", 1), ("Bo", 1), ("Cy", 2)]
    assert get_ranks(min_year=2003) == []


def test_scorer_totals_are_grouped_by_host_country(spark):
    goals_df = create_table_df(
        spark,
        GOALSCORERS,
        make_goal_rows(FINAL, Ana=2) + make_goal_rows(SEMI_FINAL, Ana=1),
    )
    matches_df = create_table_df(
        spark,
        MATCH_RESULTS,
        [(*FINAL, 2, 0, "Cup", "East"), (*SEMI_FINAL, 1, 0, "Cup", "West")],
    )
    assert_same_rows(
        scorers.scorer_totals(goals_df, matches_df).select("country", "goals"),
        [("East", 2), ("West", 1)],
    )


def test_date_cutoff_applies_to_unbeaten_periods_but_not_eligibility(spark):
    defeats = [
        (match_date, "A", "B", 0, 1, "Friendly")
        for match_date in ("1979-12-31", "1980-01-01", "1980-01-11")
    ]
    matches_df = create_table_df(
        spark,
        MATCH_RESULTS,
        [("1978-06-01", "C", "A", 0, 0, "FIFA World Cup"), *defeats],
    )
    expected_row = ("A", "B", date(1980, 1, 11), "B", date(1980, 1, 1), 10)
    assert collect_tuples(spells.longest_unbeaten_periods(matches_df)) == [expected_row]


def test_unbeaten_periods_sort_longest_first_regardless_of_partitioning(spark, odd_dir):
    matches_df = read_table(spark, odd_dir, MATCH_RESULTS)
    periods = collect_tuples(spells.longest_unbeaten_periods(matches_df))
    assert [row[-1] for row in periods] == sorted(
        (row[-1] for row in periods), reverse=True
    )
    assert (
        collect_tuples(spells.longest_unbeaten_periods(matches_df.repartition(7)))
        == periods
    )


def test_win_on_same_date_as_defeat_counts_towards_preceding_unbeaten_run(spark):
    scores = [("01", 1, 1), ("02", 0, 1), ("02", 2, 0), ("03", 1, 0)]
    matches_df = create_table_df(
        spark,
        MATCH_RESULTS,
        [(f"2000-01-{day}", "A", "B", *score) for day, *score in scores],
    )
    runs_df = spells.unbeaten_match_runs(matches_df).filter("team = 'A'")
    assert collect_tuples(runs_df) == [
        ("A", 2, 1, date(2000, 1, 1), date(2000, 1, 2), False)
    ]


def test_recent_form_uses_inclusive_365_day_lookback(spark):
    match_dates = ["2001-01-01", "2001-01-02", "2002-01-02", "2002-01-02"]
    form_df = records.team_recent_form(
        create_table_df(
            spark, MATCH_RESULTS, [(day, "A", "B", 2, 0) for day in match_dates]
        )
    )
    assert collect_tuples(
        form_df.filter("team = 'A' AND match_date = '2002-01-02'")
    ) == [("A", date(2002, 1, 2), 1, 3, 2, 365)]
