"""Model output and its evaluation metrics."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tallyworks import settings
from tallyworks.plans.lineage import get_shared_dir
from tallyworks.sources.outputs import generate_run_id

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's full ``result`` and a small ``report`` of evaluation metrics."""

    result: DataFrame
    report: DataFrame

    def reported(self, table_name: str) -> DataFrame:
        """Save and log the report, then return the result.

        The report is written as a new ``run`` partition of the Parquet table ``table_name`` under
        ``spark.tallyworks.reportDir``, which defaults to ``reports`` in the shared directory.
        """
        spark = self.report.sparkSession
        report_dir = (
            settings.get_report_dir(spark) or f"{get_shared_dir(spark)}/reports"
        )
        path = f"{report_dir}/{table_name}/run={generate_run_id()}"
        self.report.write.parquet(path)
        for row in spark.read.schema(self.report.schema).parquet(path).collect():
            logger.info("%s: %s", table_name, row.asDict())
        logger.info("%s: stored in %s", table_name, path)
        return self.result


def compute_mean_absolute_errors(
    test_df: DataFrame, target_col: str, prediction_col: str, baseline: Column
) -> DataFrame:
    """Return one row with the non-null target count and the mean absolute errors of the model and the baseline."""
    return test_df.withColumn("_baseline", baseline).agg(
        count(target_col).alias("test_rows"),
        avg(F.abs(col(target_col) - col(prediction_col))).alias("model_error"),
        avg(F.abs(col(target_col) - col("_baseline"))).alias("baseline_error"),
    )
