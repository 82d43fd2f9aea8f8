"""Probabilities of a home win, a draw and an away win, learnt from earlier results.

Teams are rated by their opponent-adjusted goal difference, and a multinomial logistic regression turns
the gap between two ratings into probabilities. Its intercepts carry the home advantage.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    log,
    struct,
    to_date,
    try_divide,
    when,
)

from tallyworks.football.matches import (
    MATCH_KEY,
    filter_valid_teams,
    filter_completed_matches,
    filter_valid_dates,
)
from tallyworks.football.ratings import opponent_adjusted_goal_difference
from tallyworks.operators.evaluation import EvaluationResult
from tallyworks.operators.joins import Lookup
from tallyworks.plans.lineage import materialize

OUTCOMES = ("home", "draw", "away")

# Later iterations barely move the gaps between ratings, which are all that the model uses.
_RATING_ITERATIONS = 5

# The share of each prediction that is spread evenly, so that no outcome is ever ruled out.
_SMOOTHING = 1e-4


@dataclass(frozen=True)
class OutcomeModel:
    """Team ratings and the regression on their gap. An unseen team is rated as average."""

    ratings: Lookup
    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, matches: DataFrame) -> "OutcomeModel":
        """Learn from completed matches."""
        rated = opponent_adjusted_goal_difference(matches, _RATING_ITERATIONS)
        ratings = Lookup(rated.select("team", "rating"), ["team"], stored=True)
        # Counting matches per hundredth of a goal leaves the solver a few thousand rows to pass over.
        observed = (
            _with_rating_gap(matches, ratings)
            .groupBy(_outcome_label().alias("label"), F.round("gap", 2).alias("gap"))
            .count()
        )
        # One imagined match per outcome between equals keeps all three outcomes in the model.
        prior = matches.sparkSession.range(len(OUTCOMES), numPartitions=1).select(
            "id", lit(0.0), lit(1)
        )
        examples = _with_features(materialize(observed.union(prior)))
        solver = LogisticRegression(
            family="multinomial", weightCol="count", regParam=1e-4, tol=1e-4
        )
        return cls(ratings, solver.fit(examples))

    def predict(self, fixtures: DataFrame) -> DataFrame:
        """Add ``p_home``, ``p_draw`` and ``p_away`` to rows that have a home and an away team."""
        scored = self.regression.transform(
            _with_features(_with_rating_gap(fixtures, self.ratings))
        )
        chances = vector_to_array(col("probability"))
        smoothed = [
            (chances[index] * (1 - _SMOOTHING) + _SMOOTHING / len(OUTCOMES)).alias(
                f"p_{outcome}"
            )
            for index, outcome in enumerate(OUTCOMES)
        ]
        return scored.select(*fixtures.columns, *smoothed)


def match_outcome_model(
    matches: DataFrame, test_from: str = "2015-01-01"
) -> EvaluationResult:
    """Train on the matches before ``test_from`` and predict each match from that day on.

    The report gives the mean log loss over the later results, for the model and for a baseline that
    always predicts the outcome shares of the training matches.
    """
    training = filter_completed_matches(filter_valid_dates(matches)).filter(
        col("match_date") < to_date(lit(test_from))
    )
    tallies = [
        count_if(_outcome_label() == index).alias(outcome)
        for index, outcome in enumerate(OUTCOMES)
    ]
    fixtures = (
        filter_valid_teams(filter_valid_dates(matches, test_from))
        .groupBy(*MATCH_KEY)
        .agg(*tallies)
    )
    predicted = materialize(OutcomeModel.fit(training).predict(fixtures))

    shares = [
        avg((_outcome_label() == index).cast("int")).alias(outcome)
        for index, outcome in enumerate(OUTCOMES)
    ]
    baseline = training.agg(struct(*shares)).scalar()
    results = F.sum(sum(col(outcome) for outcome in OUTCOMES))

    def log_loss(chance_prefix: str) -> Column:
        surprises = [
            when(
                col(outcome) > 0, -col(outcome) * log(chance_prefix + outcome)
            ).otherwise(0.0)
            for outcome in OUTCOMES
        ]
        # The logarithm of a zero chance is null in SQL, and stands for an infinite loss.
        return try_divide(F.sum(coalesce(sum(surprises), lit(float("inf")))), results)

    report = predicted.withColumn("baseline", baseline).agg(
        coalesce(results, lit(0)).alias("test_rows"),
        log_loss("p_").alias("model_loss"),
        log_loss("baseline.").alias("baseline_loss"),
    )
    return EvaluationResult(predicted.drop(*OUTCOMES), report)


def _outcome_label() -> Column:
    """The position of a match's outcome in ``OUTCOMES``; null without both scores."""
    home = col("home_score")
    away = col("away_score")
    return when(home > away, 0).when(home == away, 1).when(home < away, 2)


def _with_rating_gap(matches: DataFrame, ratings: Lookup) -> DataFrame:
    rated = ratings.attach_each(
        matches, {"home_": ["home_team"], "away_": ["away_team"]}
    )
    gap = coalesce("home_rating", lit(0.0)) - coalesce("away_rating", lit(0.0))
    return rated.select(*matches.columns, gap.alias("gap"))


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array("gap")))
