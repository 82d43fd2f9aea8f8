"""Purchase amount prediction from product and customer demographic features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from tallyworks.operators.backoff import BackoffModel
from tallyworks.operators.evaluation import (
    EvaluationResult,
    compute_mean_absolute_errors,
)
from tallyworks.retail.spending import DEMOGRAPHIC_COLUMNS

# Products not seen in training fall back to the estimate for their category.
BACKOFF_LEVELS = (("product_id",), ("product_category",))


def purchase_amount_model(
    purchases: DataFrame, holdout_modulus: int = 5
) -> EvaluationResult:
    """Predict purchase amounts for customers whose id is divisible by ``holdout_modulus``, training on the rest.

    The report gives the mean absolute error on the holdout set, for the model and for a baseline that
    always predicts the mean training amount.
    """
    is_holdout = (col("user_id") % holdout_modulus).eqNullSafe(0)
    train_df = purchases.filter(~is_holdout)
    model = BackoffModel.fit(
        train_df, "purchase", BACKOFF_LEVELS, traits=DEMOGRAPHIC_COLUMNS
    )
    predictions = model.predict(
        purchases.filter(is_holdout), "predicted_purchase"
    ).select("user_id", "product_id", "purchase", "predicted_purchase")
    baseline = train_df.agg(avg("purchase")).scalar()
    return EvaluationResult(
        predictions,
        compute_mean_absolute_errors(
            predictions, "purchase", "predicted_purchase", baseline
        ),
    )
