"""Entry points that run the retail analyses with default settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.retail import (
    amount_model,
    baskets,
    favourites,
    products,
    recommendations,
    segments,
    spending,
)
from tallyworks.sources.csv_files import rename_to_csv_headers
from tallyworks.sources.schemas import PURCHASES
from tallyworks.sources.tables import read_table


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PURCHASES)


def purchases_with_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases with columns renamed to their CSV headers for export."""
    return rename_to_csv_headers(_read_purchases(spark, data_dir), PURCHASES)


def customer_average_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average purchase amount of each customer whose marital status is single."""
    return spending.customer_average_spend(_read_purchases(spark, data_dir))


def top_spending_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupations with the highest average spend among single customers, per city category."""
    return spending.top_spending_occupations(_read_purchases(spark, data_dir))


def gender_spend_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average spend of single men minus that of single women, per segment."""
    return spending.gender_spend_gap(_read_purchases(spark, data_dir))


def gender_spend_gap_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spending gap for non-null segments that contain both genders."""
    return spending.gender_spend_gap_matched(_read_purchases(spark, data_dir))


def segments_where_men_spend_more(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments where single men outspend single women, falling back to those with the narrowest gap."""
    return spending.segments_where_men_spend_more(_read_purchases(spark, data_dir))


def demographic_spend_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending by age band, gender and city category, with all subtotals."""
    return spending.demographic_spend_subtotals(_read_purchases(spark, data_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per customer."""
    return spending.customer_profiles(_read_purchases(spark, data_dir))


def approx_purchase_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the purchase amount for each demographic."""
    return spending.approx_purchase_quantiles(_read_purchases(spark, data_dir))


def top_segments_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments that buy each product most often."""
    return favourites.top_segments_per_product(_read_purchases(spark, data_dir))


def top_segments_per_known_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments that buy each product most often, excluding null product IDs."""
    return favourites.top_segments_per_known_product(_read_purchases(spark, data_dir))


def product_counts_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by occupation, product and gender."""
    return favourites.product_counts_by_demographic(_read_purchases(spark, data_dir))


def top_products_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently purchased products per occupation and gender."""
    return favourites.top_products_by_demographic(_read_purchases(spark, data_dir))


def top_products_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products per occupation and gender, with display labels."""
    return favourites.top_products_labelled(_read_purchases(spark, data_dir))


def top_product_single_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one top product per occupation and gender."""
    return favourites.top_product_single_winner(_read_purchases(spark, data_dir))


def top_categories_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently purchased categories per occupation and gender."""
    return favourites.top_categories_by_demographic(_read_purchases(spark, data_dir))


def demographic_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the top categories and top products on occupation and gender."""
    return favourites.demographic_favourites(_read_purchases(spark, data_dir))


def product_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with the cumulative revenue share."""
    return products.product_revenue_ranking(_read_purchases(spark, data_dir))


def approx_buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers of each product."""
    return products.approx_buyers_per_product(_read_purchases(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five other products most often bought by each product's buyers."""
    return baskets.products_bought_together(_read_purchases(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent category itemsets, with a minimum support of 5% of customers."""
    return baskets.frequent_category_sets(_read_purchases(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer and report the holdout hit rates."""
    return recommendations.product_recommendations(
        _read_purchases(spark, data_dir)
    ).reported("recommendations")


def purchase_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict purchase amounts for held-out customers and report the test errors."""
    return amount_model.purchase_amount_model(
        _read_purchases(spark, data_dir)
    ).reported("purchase_amounts")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of six segments and report the segment sizes and centroids."""
    return segments.customer_segments(_read_purchases(spark, data_dir)).reported(
        "customer_segments"
    )
