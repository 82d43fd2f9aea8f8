"""Customer spending metrics. Averages ignore null amounts but include zero and negative ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    grouping,
    grouping_id,
    mode,
    percentile_approx,
    size,
    struct,
    try_divide,
    when,
)

from tallyworks.operators.joins import HotKeys
from tallyworks.operators.leaders import get_max_rows_per_group
from tallyworks.plans.sizing import compute_num_partitions, is_small_input

# Coded values used in the purchases table.
MARITAL_STATUS_SINGLE = 0
MALE, FEMALE = "M", "F"

SEGMENT_COLUMNS = ("age", "city_category")
DEMOGRAPHIC_COLUMNS = ("age", "gender", "city_category")
GAP_COLUMNS = (*SEGMENT_COLUMNS, "male_avg", "female_avg", "gap")

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def filter_by_marital_status(
    purchases: DataFrame, marital_status: int = MARITAL_STATUS_SINGLE
) -> DataFrame:
    """Return the purchases of customers with the given marital status."""
    return purchases.filter(col("marital_status") == marital_status)


def customer_average_spend(
    purchases: DataFrame, marital_status: int = MARITAL_STATUS_SINGLE
) -> DataFrame:
    """Return the average purchase amount per customer, occupation and city category, highest first."""
    return (
        filter_by_marital_status(purchases, marital_status)
        .groupBy("user_id", "occupation", "city_category")
        .agg(avg("purchase").alias("avg_purchase"))
        .orderBy(desc("avg_purchase"), "user_id", "occupation", "city_category")
    )


def top_spending_occupations(
    purchases: DataFrame, marital_status: int = MARITAL_STATUS_SINGLE
) -> DataFrame:
    """Return the occupations with the highest average purchase amount in each city category, including ties."""
    averages = (
        filter_by_marital_status(purchases, marital_status)
        .dropna(subset=["city_category", "occupation", "purchase"])
        .groupBy("city_category", "occupation")
        .agg(count("*").alias("sales"), avg("purchase").alias("avg_purchase"))
    )
    return get_max_rows_per_group(averages, ["city_category"], "avg_purchase")


def average_spend_by_gender(
    purchases: DataFrame, marital_status: int = MARITAL_STATUS_SINGLE
) -> DataFrame:
    """Return each gender's average spend, the gap and whether both are present, per age band and city category.

    A single aggregation covers both genders. The result is unsorted, so this also works on streaming DataFrames.
    """

    def is_gender(code: str) -> Column:
        return col("gender") == code

    return (
        filter_by_marital_status(purchases, marital_status)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            avg(when(is_gender(MALE), col("purchase"))).alias("male_avg"),
            avg(when(is_gender(FEMALE), col("purchase"))).alias("female_avg"),
            (bool_or(is_gender(MALE)) & bool_or(is_gender(FEMALE))).alias("has_both"),
        )
        .withColumn("gap", col("male_avg") - col("female_avg"))
    )


def gender_spend_gap(
    purchases: DataFrame, marital_status: int = MARITAL_STATUS_SINGLE
) -> DataFrame:
    """Return men's average spend minus women's per age band and city category, or null if either is missing."""
    return (
        average_spend_by_gender(purchases, marital_status)
        .select(*GAP_COLUMNS)
        .orderBy(*SEGMENT_COLUMNS)
    )


def gender_spend_gap_matched(
    purchases: DataFrame, marital_status: int = MARITAL_STATUS_SINGLE
) -> DataFrame:
    """Return the spending gap for non-null age bands and city categories with purchases by both genders."""
    averages = average_spend_by_gender(
        purchases.dropna(subset=list(SEGMENT_COLUMNS)), marital_status
    )
    return averages.filter("has_both").select(*GAP_COLUMNS).orderBy(*SEGMENT_COLUMNS)


def segments_where_men_spend_more(
    purchases: DataFrame, marital_status: int = MARITAL_STATUS_SINGLE
) -> DataFrame:
    """Return the non-null segments where men outspend women, falling back to those with the narrowest gap."""
    gaps = average_spend_by_gender(
        purchases.dropna(subset=list(SEGMENT_COLUMNS)), marital_status
    ).select(*GAP_COLUMNS)
    # If any gap is positive then so is the maximum, so the second condition adds rows only as a fallback.
    return gaps.filter(
        (col("gap") > 0) | (col("gap") == gaps.agg(F.max("gap")).scalar())
    )


def demographic_spend_subtotals(purchases: DataFrame) -> DataFrame:
    """Aggregate purchase counts, customer counts and spending over a cube of age band, gender and city category.

    ``rolled_up`` is the grouping ID, with bit values 4, 2 and 1 for those columns. Purchases are
    pre-aggregated per customer, so the cube's eightfold expansion applies to customers instead of purchases.
    """
    per_customer = purchases.groupBy(*DEMOGRAPHIC_COLUMNS, "user_id").agg(
        *_partial_spend_aggregates()
    )
    subtotals = per_customer.cube(*DEMOGRAPHIC_COLUMNS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        count_distinct("user_id").alias("customers"),
        *_final_spend_aggregates(),
    )
    return subtotals.select(
        "rolled_up",
        *DEMOGRAPHIC_COLUMNS,
        "sales",
        "customers",
        "total_purchase",
        "avg_purchase",
    )


def customer_profiles(purchases: DataFrame) -> DataFrame:
    """Return each customer's purchase count, spending, distinct product count and most frequent category.

    Purchases are repartitioned before aggregation, with a partition count that scales with the table, so
    per-task memory is independent of table size and file layout. Skewed customers (hot keys) are salted
    across partitions.
    """
    valid = purchases.select(
        "user_id", "product_id", "product_category", "purchase"
    ).dropna(subset="user_id")
    num_partitions = compute_num_partitions(
        valid.sparkSession, 0 if is_small_input(valid) else valid.count()
    )
    hot_keys = HotKeys(valid, ["user_id"], "piece")
    return hot_keys.treat_apart(
        valid,
        lambda df: _build_profiles_single_stage(
            df.repartition(num_partitions, "user_id")
        ),
        lambda df: _build_profiles_multi_stage(
            hot_keys.split(df).repartition(num_partitions, "user_id", "piece")
        ),
    )


def _build_profiles_single_stage(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("user_id").agg(
        count("*").alias("sales"),
        F.sum("purchase").alias("total_purchase"),
        try_divide(F.sum("purchase"), count("purchase")).alias("avg_purchase"),
        size(collect_set("product_id")).cast("bigint").alias("products"),
        mode("product_category", deterministic=True).alias("favourite_category"),
    )


def _build_profiles_multi_stage(purchases: DataFrame) -> DataFrame:
    """Build profiles from product and category counts, using one shuffle that spreads each customer across tasks."""
    by_category = col("by_category")
    counts = (
        purchases.groupingSets(
            [["user_id", "product_id"], ["user_id", "product_category"]],
            *("user_id", "product_id", "product_category"),
        )
        .agg(
            (grouping("product_id") == 1).alias("by_category"),
            *_partial_spend_aggregates(),
        )
        .withColumns(
            {
                name: when(by_category, col(name))
                for name in ("sales", "amounts", "spent")
            }
        )
    )
    sort_key = struct((-col("sales")).alias("rarity"), "product_category")
    favourite = F.min(when(col("product_category").isNotNull(), sort_key))[
        "product_category"
    ]
    return counts.groupBy("user_id").agg(
        *_final_spend_aggregates(),
        count("product_id").alias("products"),
        favourite.alias("favourite_category"),
    )


def approx_purchase_quantiles(
    purchases: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each demographic's quartiles and 99th percentile to within ``rank_error`` of the true rank."""
    estimates = percentile_approx(
        "purchase", list(QUANTILES.values()), int(1 / rank_error)
    )
    return (
        purchases.filter(col("purchase").isNotNull())
        .groupBy(*DEMOGRAPHIC_COLUMNS)
        .agg(
            count("*").alias("sales"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def _partial_spend_aggregates() -> list[Column]:
    return [
        count("*").alias("sales"),
        count("purchase").alias("amounts"),
        F.sum("purchase").alias("spent"),
    ]


def _final_spend_aggregates() -> list[Column]:
    """Return the expressions that merge the output of ``_partial_spend_aggregates`` into final metrics."""
    return [
        F.sum("sales").alias("sales"),
        F.sum("spent").alias("total_purchase"),
        try_divide(F.sum("spent"), F.sum("amounts")).alias("avg_purchase"),
    ]
