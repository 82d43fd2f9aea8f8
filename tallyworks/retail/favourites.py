"""Purchase frequency reports by customer segment and demographic.

Unless stated otherwise, every purchase is counted, null keys form their own groups and ties are kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, when

from tallyworks.operators.leaders import (
    get_first_per_group,
    get_max_rows_per_group,
    get_max_rows_by_join,
)
from tallyworks.retail.spending import FEMALE, SEGMENT_COLUMNS

AUDIENCE_COLUMNS = ("occupation", "gender")

# Display labels for female and for all other gender values.
FEMALE_LABEL, OTHER_LABEL = "Zene", "Muskarci"

_REPORT_KEY = ("occupation", "product_id", "gender")


def count_sales_by_segment(purchases: DataFrame) -> DataFrame:
    """Count ``sales`` per product, age band and city category."""
    return purchases.groupBy("product_id", *SEGMENT_COLUMNS).agg(
        count("*").alias("sales")
    )


def top_segments_per_product(purchases: DataFrame) -> DataFrame:
    """Return each product's top segments (age band and city category), sorted by sales descending."""
    return top_segments_from_counts(count_sales_by_segment(purchases))


def top_segments_from_counts(counts: DataFrame) -> DataFrame:
    """Return each product's top segments from the output of ``count_sales_by_segment``."""
    return _sort_by_sales_desc(get_max_rows_per_group(counts, ["product_id"], "sales"))


def top_segments_per_known_product(purchases: DataFrame) -> DataFrame:
    """Return each product's top segments by joining on its maximum sales, which excludes null product ids."""
    return _sort_by_sales_desc(
        get_max_rows_by_join(count_sales_by_segment(purchases), ["product_id"], "sales")
    )


def product_counts_by_demographic(purchases: DataFrame) -> DataFrame:
    """Count ``sales`` per occupation, product and gender, sorted by those columns."""
    return _count_product_sales(purchases, "sales").orderBy(*_REPORT_KEY)


def top_products_by_demographic(purchases: DataFrame) -> DataFrame:
    """Return the most purchased products per occupation and gender, sorted by occupation, product and gender."""
    return top_products_from_counts(_count_product_sales(purchases, "product_sales"))


def top_products_from_counts(counts: DataFrame) -> DataFrame:
    """Return the top products per occupation and gender from pre-aggregated ``product_sales`` counts."""
    return get_max_rows_per_group(counts, AUDIENCE_COLUMNS, "product_sales").orderBy(
        *_REPORT_KEY
    )


def top_products_labelled(
    purchases: DataFrame,
    female_label: str = FEMALE_LABEL,
    other_label: str = OTHER_LABEL,
) -> DataFrame:
    """Return the top products with gender display labels, applied after ranking so that no groups are merged."""
    label = when(col("gender") == FEMALE, female_label).otherwise(other_label)
    return top_products_by_demographic(purchases).withColumn("gender", label)


def top_product_single_winner(purchases: DataFrame) -> DataFrame:
    """Return exactly one top product per occupation and gender. Ties go to the smaller id, nulls first."""
    counts = _count_product_sales(purchases, "product_sales").select(
        *AUDIENCE_COLUMNS, "product_id", "product_sales"
    )
    return get_first_per_group(
        counts, AUDIENCE_COLUMNS, [desc("product_sales"), "product_id"]
    )


def top_categories_by_demographic(purchases: DataFrame) -> DataFrame:
    """Return the most purchased product categories per occupation and gender."""
    counts = purchases.groupBy(*AUDIENCE_COLUMNS, "product_category").agg(
        count("*").alias("category_sales")
    )
    return get_max_rows_per_group(counts, AUDIENCE_COLUMNS, "category_sales")


def demographic_favourites(purchases: DataFrame) -> DataFrame:
    """Join the top categories to the top products for each non-null occupation and gender.

    Ties produce a row per category and product combination. A top product need not belong to a top category.
    """
    return top_categories_by_demographic(purchases).join(
        top_products_by_demographic(purchases), list(AUDIENCE_COLUMNS)
    )


def _count_product_sales(purchases: DataFrame, count_column: str) -> DataFrame:
    return purchases.groupBy(*_REPORT_KEY).agg(count("*").alias(count_column))


def _sort_by_sales_desc(segments: DataFrame) -> DataFrame:
    return segments.orderBy(desc("sales"), "product_id", *SEGMENT_COLUMNS)
