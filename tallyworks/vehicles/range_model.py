"""Impute missing electric ranges in vehicle registrations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, when

from tallyworks.operators.backoff import BackoffModel
from tallyworks.operators.evaluation import (
    EvaluationResult,
    compute_mean_absolute_errors,
)

# Grouping keys, ordered from most to least specific.
BACKOFF_LEVELS = (
    ("make", "model", "electric_vehicle_type", "model_year"),
    ("make", "model"),
    ("electric_vehicle_type",),
)


def electric_range_imputation(
    vehicles: DataFrame, test_modulus: int = 5
) -> EvaluationResult:
    """Predict each registration's range from its make, model, type and model year.

    ``row_role`` is ``missing`` if the range is null or not positive, ``test`` if the vehicle ID is
    divisible by ``test_modulus``, and ``train`` otherwise. The report gives the mean absolute error on
    the test set for both the model and a baseline that always predicts the mean training range.
    """
    split_label = when(col("dol_vehicle_id") % test_modulus == 0, "test").otherwise(
        "train"
    )
    split_df = vehicles.withColumn(
        "row_role", when(col("electric_range") > 0, split_label).otherwise("missing")
    )
    train_df = split_df.filter(col("row_role") == "train")
    model = BackoffModel.fit(train_df, "electric_range", BACKOFF_LEVELS)
    predictions_df = model.predict(split_df, "predicted_range").select(
        "dol_vehicle_id",
        "make",
        "model",
        "model_year",
        "electric_range",
        "row_role",
        "predicted_range",
    )
    test_df = predictions_df.filter(col("row_role") == "test")
    baseline = train_df.agg(avg("electric_range")).scalar()
    return EvaluationResult(
        predictions_df,
        compute_mean_absolute_errors(
            test_df, "electric_range", "predicted_range", baseline
        ),
    )
