"""A single job that builds all retail reports from CSV files of purchases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    grouping_id,
    lit,
    try_divide,
    when,
)

from tallyworks.operators.leaders import get_max_rows_per_group
from tallyworks.plans.lineage import materialize
from tallyworks.retail.favourites import (
    AUDIENCE_COLUMNS,
    top_products_from_counts,
    top_segments_from_counts,
)
from tallyworks.retail.spending import (
    FEMALE,
    MALE,
    SEGMENT_COLUMNS,
    MARITAL_STATUS_SINGLE,
)
from tallyworks.sources.csv_files import CsvOptions, read_csv
from tallyworks.sources.outputs import write_reports, union_reports
from tallyworks.sources.schemas import PURCHASES

# A customer's age and gender and a product's category rarely vary, so three grouping sets cover all five reports.
_BY_CUSTOMER = ("user_id", *AUDIENCE_COLUMNS, *SEGMENT_COLUMNS)
_BY_SEGMENT = ("product_id", *SEGMENT_COLUMNS)
_BY_AUDIENCE = (*AUDIENCE_COLUMNS, "product_id", "product_category")

# The metric column of each report, renamed to "figure" in the overview.
_REPORT_METRICS = {
    "customer_spend": "avg_purchase",
    "product_segment": "sales",
    "favourite_product": "product_sales",
    "favourite_category": "category_sales",
    "gender_gap": "gap",
}
_GROUPING_COLUMNS = (
    "user_id",
    "occupation",
    "gender",
    "age",
    "city_category",
    "product_id",
    "product_category",
)


def retail_reports(
    spark: SparkSession, path: str, output_dir: str, csv_options: CsvOptions = None
) -> DataFrame:
    """Write each report to its own directory under ``output_dir`` and return a combined overview.

    The aggregates for all reports are computed in a single scan, and only those aggregates are materialized.
    """
    totals = materialize(
        _aggregate_grouping_sets(read_csv(spark, path, PURCHASES, csv_options))
    )

    def get_totals(grouping: tuple[str, ...]) -> DataFrame:
        return totals.filter(
            col("left_out")
            == int(
                "".join("0" if key in grouping else "1" for key in _GROUPING_COLUMNS), 2
            )
        )

    singles = get_totals(_BY_CUSTOMER).filter("has_singles")
    audiences = get_totals(_BY_AUDIENCE)
    customer_keys = ("user_id", "occupation", "city_category")
    category_keys = (*AUDIENCE_COLUMNS, "product_category")
    spend = singles.groupBy(*customer_keys).agg(_mean_purchase().alias("avg_purchase"))
    gaps = singles.groupBy(*SEGMENT_COLUMNS).agg(
        _mean_purchase(MALE).alias("male_avg"),
        _mean_purchase(FEMALE).alias("female_avg"),
    )
    products = audiences.groupBy("occupation", "product_id", "gender").agg(
        F.sum("sales").alias("product_sales")
    )
    categories = audiences.groupBy(*category_keys).agg(
        F.sum("sales").alias("category_sales")
    )
    reports = {
        "customer_spend": spend.orderBy(desc("avg_purchase"), *customer_keys),
        "product_segment": top_segments_from_counts(
            get_totals(_BY_SEGMENT).select(*_BY_SEGMENT, "sales")
        ),
        "favourite_product": top_products_from_counts(products),
        "favourite_category": get_max_rows_per_group(
            categories, AUDIENCE_COLUMNS, "category_sales"
        ).orderBy(*category_keys),
        "gender_gap": gaps.withColumn(
            "gap", col("male_avg") - col("female_avg")
        ).orderBy(*SEGMENT_COLUMNS),
    }
    written = write_reports(reports, output_dir)
    overview = {
        name: report.withColumnRenamed(_REPORT_METRICS[name], "figure")
        for name, report in written.items()
    }
    return union_reports(overview, [*_GROUPING_COLUMNS, "figure"])


def _aggregate_grouping_sets(purchases: DataFrame) -> DataFrame:
    """Aggregate by grouping set, with the grouping ID in ``left_out``. Amounts cover single customers only."""
    is_single = col("marital_status") == MARITAL_STATUS_SINGLE
    amount = when(is_single, col("purchase"))
    return purchases.groupingSets(
        [_BY_CUSTOMER, _BY_SEGMENT, _BY_AUDIENCE], *_GROUPING_COLUMNS
    ).agg(
        grouping_id().alias("left_out"),
        count("*").alias("sales"),
        bool_or(is_single).alias("has_singles"),
        count(amount).alias("amounts"),
        F.sum(amount).alias("spent"),
    )


def _mean_purchase(gender: str | None = None) -> Column:
    condition = col("gender") == gender if gender else lit(True)
    return try_divide(
        *(F.sum(when(condition, col(name))) for name in ("spent", "amounts"))
    )
