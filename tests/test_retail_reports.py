"""Tests for the business rules and sort order of the retail reports. The malformed values are synthetic."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyworks.retail import (
    baskets,
    favourites,
    jobs,
    products,
    queries,
    spending,
    sql,
)
from tallyworks.sources import csv_files
from tallyworks.sources.schemas import PURCHASES
from tallyworks.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_table_df,
    read_records,
    read_rows_in_file_order,
    collect_tuples,
    write_lines,
)


def create_purchases_df(spark, columns: str, rows):
    return create_table_df(
        spark,
        PURCHASES,
        [{"marital_status": 0, **dict(zip(columns.split(), row))} for row in rows],
    )


def test_tied_categories_and_products_yield_all_combinations(spark):
    rows = [(1, "F", 1, "P1"), (1, "F", 2, "P2"), (None, "F", 1, "P1")]
    purchases = create_purchases_df(
        spark, "occupation gender product_category product_id", rows
    )
    result = favourites.demographic_favourites(purchases)
    assert_same_rows(
        result,
        [
            (1, "F", category, 1, product, 1)
            for category in (1, 2)
            for product in ("P1", "P2")
        ],
    )


def test_occupations_sort_numerically_with_nulls_first(spark):
    purchases = create_purchases_df(
        spark, "occupation gender", [(10, "F"), (2, "f"), (2, None), (None, "M")]
    )
    for report in (
        favourites.product_counts_by_demographic,
        favourites.top_products_by_demographic,
    ):
        assert collect_tuples(report(purchases).select("occupation", "gender")) == [
            (None, "M"),
            (2, None),
            (2, "f"),
            (10, "F"),
        ]
    labelled = favourites.top_products_labelled(purchases, "women", "others")
    assert [row.gender for row in labelled.collect()] == [
        "others",
        "others",
        "others",
        "women",
    ]


def test_single_gender_segment_appears_only_in_full_gap_report(spark):
    rows = [("young", "A", "M", 5), ("old", "A", "M", 5), ("old", "A", "F", None)]
    purchases = create_purchases_df(spark, "age city_category gender purchase", rows)
    assert [row.age for row in spending.gender_spend_gap(purchases).collect()] == [
        "old",
        "young",
    ]
    assert collect_tuples(spending.gender_spend_gap_matched(purchases)) == [
        ("old", "A", 5.0, None, None)
    ]


def test_returns_narrowest_gap_segments_when_men_never_spend_more(spark):
    female_spend_by_city = {"A": 12, "B": 12, "C": 30}
    rows = [
        ("old", city, *buyer)
        for city, amount in female_spend_by_city.items()
        for buyer in [("M", 10), ("F", amount)]
    ]
    result = spending.segments_where_men_spend_more(
        create_purchases_df(spark, "age city_category gender purchase", rows)
    )
    assert_same_rows(result.select("city_category", "gap"), [("A", -2.0), ("B", -2.0)])


def test_zero_total_revenue_yields_ranks_and_null_shares(spark):
    purchases = create_purchases_df(
        spark, "product_id purchase", [("P1", 5), ("P2", 5), ("P3", -10)]
    )
    expected = [("P1", 5, 1, None), ("P2", 5, 1, None), ("P3", -10, 3, None)]
    assert_same_rows(products.product_revenue_ranking(purchases), expected)


@pytest.mark.parametrize(
    "customers, frequent", [(60, {"2", "10", "2,10"}), (61, {"2"})]
)
def test_frequent_category_sets_require_at_least_five_percent_support(
    spark, customers, frequent
):
    rows = [(user, 2) for user in range(customers)] + [(user, 10) for user in range(3)]
    itemsets = baskets.frequent_category_sets(
        create_purchases_df(spark, "user_id product_category", rows)
    )
    assert {row.categories for row in itemsets.collect()} == frequent


def test_job_reads_csv_and_writes_sorted_reports(spark, odd_dir, tmp_path):
    path = str(tmp_path / "purchases")
    csv_files.write_csv(
        queries.purchases_with_headings(spark, odd_dir).repartition(3), path
    )
    inferred = csv_files.read_csv_inferred(
        spark, path, PURCHASES, csv_files.MULTILINE_OPTIONS
    )
    assert_matches_sql(inferred, odd_dir, sql.PURCHASES_THROUGH_CSV)
    summary = jobs.retail_reports(
        spark, path, str(tmp_path / "out"), csv_files.LOSSLESS_OPTIONS
    )
    assert_matches_sql(summary, odd_dir, sql.RETAIL_REPORTS)
    for report, sort_columns, descending in [
        ("customer_spend", ["avg_purchase"], True),
        ("product_segment", ["sales"], True),
        ("favourite_product", ["occupation", "product_id", "gender"], False),
        ("favourite_category", ["occupation", "gender", "product_category"], False),
        ("gender_gap", ["age", "city_category"], False),
    ]:
        rows = read_rows_in_file_order(tmp_path / "out" / report)
        sort_keys = [
            [(row[name] is not None, row[name]) for name in sort_columns]
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys, reverse=descending)


def test_job_reads_malformed_amount_as_null(spark, tmp_path):
    lines = [
        ",".join(PURCHASES.headings),
        "1,P1,M,55+,2,A,1,0,3,10",
        "1,P1,M,55+,2,A,1,0,3,ten",
    ]
    summary = jobs.retail_reports(
        spark, write_lines(tmp_path / "in.csv", lines), str(tmp_path / "out")
    )
    metrics = dict(collect_tuples(summary.select("report", "figure")))
    assert (metrics["customer_spend"], metrics["favourite_product"]) == (10, 2)


def test_approx_buyer_counts_are_close_to_exact_counts(spark, data_dir):
    buyers = defaultdict(list)
    for row in read_records(data_dir, PURCHASES):
        buyers[row["product_id"]].append(row["user_id"])
    estimates = products.approx_buyers_per_product(
        read_table(spark, data_dir, PURCHASES).repartition(3)
    ).collect()
    assert_same_rows(
        [row[:2] for row in estimates],
        [(product, len(users)) for product, users in buyers.items()],
    )
    for product, _, estimate in estimates:
        assert estimate == pytest.approx(len(set(buyers[product]) - {None}), rel=0.05)


def test_product_with_only_null_user_ids_has_zero_buyers(spark):
    purchases = create_purchases_df(
        spark, "user_id product_id", [(None, "P1"), (0, "P2"), (0, "P2")]
    )
    assert_same_rows(
        products.approx_buyers_per_product(purchases), [("P1", 1, 0), ("P2", 2, 1)]
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    amounts = defaultdict(list)
    for row in read_records(data_dir, PURCHASES):
        if row["purchase"] is not None:
            amounts[row["age"], row["gender"], row["city_category"]].append(
                row["purchase"]
            )
    estimates = spending.approx_purchase_quantiles(
        read_table(spark, data_dir, PURCHASES).repartition(3)
    ).collect()
    assert_same_rows(
        [row[:4] for row in estimates],
        [(*group, len(values)) for group, values in amounts.items()],
    )
    for row in estimates:
        values, tolerance = sorted(amounts[row[:3]]), 0.005 * row.sales + 1
        for name, quantile in spending.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.sales <= max_rank + tolerance
            )


@pytest.mark.parametrize("customers", [300, 1200])
def test_customer_profiles_partition_size_stays_bounded_as_input_grows(
    spark, at_scale, customers
):
    purchases = create_table_df(
        spark,
        PURCHASES,
        [(user, product) for user in range(customers) for product in "AB"],
    )
    sales_by_partition = (
        spending.customer_profiles(purchases).groupBy(spark_partition_id()).sum("sales")
    )
    sales = [total for _, total in collect_tuples(sales_by_partition)]
    assert sum(sales) == 2 * customers and max(sales) <= 140
