"""Evaluate the retail models on held-out data, using reference metrics computed in plain Python."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyworks.retail.amount_model import purchase_amount_model
from tallyworks.retail.recommendations import product_recommendations
from tallyworks.retail.segments import customer_segments
from tallyworks.sources.schemas import PURCHASES
from tallyworks.sources.tables import read_table
from tests.support import assert_same_rows, create_table_df, read_records


def is_held_out(row: dict) -> bool:
    return row["user_id"] is not None and row["user_id"] % 5 == 0


def test_amount_model_scores_all_held_out_rows_and_beats_mean_baseline(spark, data_dir):
    evaluation = purchase_amount_model(read_table(spark, data_dir, PURCHASES))
    rows = evaluation.result.collect()
    records = read_records(data_dir, PURCHASES)
    expected = [
        (row["user_id"], row["product_id"], row["purchase"])
        for row in records
        if is_held_out(row)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(math.isfinite(row.predicted_purchase) for row in rows)

    test_rows = [row for row in rows if row.purchase is not None]
    if len(test_rows) >= 1000:
        train_mean = fmean(
            row["purchase"]
            for row in records
            if not is_held_out(row) and row["purchase"] is not None
        )
        model_mae = fmean(
            abs(row.purchase - row.predicted_purchase) for row in test_rows
        )
        baseline_mae = fmean(abs(row.purchase - train_mean) for row in test_rows)
        assert model_mae < 0.3 * baseline_mae
        assert_same_rows(evaluation.report, [(len(test_rows), model_mae, baseline_mae)])


def test_held_out_amounts_do_not_leak_into_training(spark, odd_dir):
    purchases = read_table(spark, odd_dir, PURCHASES)
    altered = purchases.withColumn(
        "purchase", when(col("user_id") % 5 == 0, 1).otherwise(col("purchase"))
    )
    assert_same_rows(
        *(
            purchase_amount_model(df).result.drop("purchase")
            for df in (purchases, altered)
        )
    )


def test_unseen_product_falls_back_to_category_prediction(spark):
    columns = ("user_id", "product_id", "product_category", "purchase")
    rows = [
        (1, "A", 1, 10),
        (1, "B", 1, 40),
        (1, "C", 2, 160),
        (5, "A", 2, 0),
        (5, "New", 1, 0),
        (5, None, None, 0),
    ]
    predictions = purchase_amount_model(
        create_table_df(spark, PURCHASES, [dict(zip(columns, row)) for row in rows])
    ).result
    assert_same_rows(
        predictions.select("product_id", "predicted_purchase"),
        [("A", 10.0), ("New", 20.0), (None, 40.0)],
    )


def split_baskets(records):
    """Return training and held-out products by customer, holding out one for customers with at least five."""
    training, held_out = defaultdict(set), {}
    for row in records:
        if row["user_id"] is not None and row["product_id"] is not None:
            training[row["user_id"]].add(row["product_id"])
    for user, basket in training.items():
        if len(basket) >= 5:
            held_out[user] = sorted(basket)[user % len(basket)]
            basket.remove(held_out[user])
    return training, held_out


def test_recommendations_are_complete_exclude_purchased_products_and_beat_best_sellers(
    spark, data_dir
):
    training, held_out = split_baskets(read_records(data_dir, PURCHASES))
    buyer_counts = Counter(
        product for basket in training.values() for product in basket
    )
    evaluation = product_recommendations(read_table(spark, data_dir, PURCHASES))
    recs_by_user = defaultdict(list)
    for user, rank, product in sorted(evaluation.result.collect()):
        recs_by_user[user].append(product)
        assert rank == len(recs_by_user[user])
    assert recs_by_user.keys() <= training.keys()
    for user, basket in training.items():
        candidates = buyer_counts.keys() - basket
        assert (
            len(recs_by_user[user])
            == len(candidates.intersection(recs_by_user[user]))
            == min(10, len(candidates))
        )

    if held_out:
        ranked_products = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        best_sellers = {
            user: [
                product for product in ranked_products if product not in training[user]
            ][:10]
            for user in held_out
        }
        model_hit_rate, baseline_hit_rate = (
            fmean(held_out[user] in recs[user] for user in held_out)
            for recs in (recs_by_user, best_sellers)
        )
        assert_same_rows(
            evaluation.report, [(len(held_out), model_hit_rate, baseline_hit_rate)]
        )
        assert len(held_out) < 1000 or model_hit_rate > 1.5 * baseline_hit_rate


def test_held_out_products_do_not_leak_into_training(spark):
    def get_recommendations(held_out_product):
        baskets = {
            4: ["A", "B", "C", "D", held_out_product],
            1: ["A", "X"],
            2: ["B", "Y"],
            3: ["A"],
        }
        rows = [
            (user, product)
            for user, products in baskets.items()
            for product in products
        ]
        return product_recommendations(create_table_df(spark, PURCHASES, rows)).result

    assert_same_rows(get_recommendations("Y"), get_recommendations("Z"))


def test_segmentation_converges_to_compact_non_empty_clusters(spark, data_dir):
    category_counts = defaultdict(Counter)
    for row in read_records(data_dir, PURCHASES):
        if row["user_id"] is not None and row["product_category"] is not None:
            category_counts[row["user_id"]][row["product_category"]] += 1
    evaluation = customer_segments(read_table(spark, data_dir, PURCHASES))
    rows = evaluation.result.collect()
    report = sorted(evaluation.report.collect())
    assert_same_rows(
        [row[:2] for row in rows],
        [(user, counts.total()) for user, counts in category_counts.items()],
    )
    if not rows:
        return

    categories = sorted(set().union(*category_counts.values()))
    profiles = np.array(
        [
            [category_counts[user][category] / sales for category in categories]
            for user, sales, _ in rows
        ]
    )
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(6))
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.99
    assert ((profiles - centroids[segments]) ** 2).sum() < 0.6 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert [row.customers for row in report] == np.bincount(segments).tolist()
    assert np.allclose(
        [[row.centre.get(category, 0) for category in categories] for row in report],
        centroids,
    )


@pytest.mark.parametrize("rare_profiles", [0, 2, 5])
def test_rare_profiles_get_own_segments_and_identical_profiles_share_one(
    spark, rare_profiles
):
    rows = [
        {"user_id": user, "product_category": min(user, rare_profiles)}
        for user in range(20_000)
    ]
    segments = (
        customer_segments(create_table_df(spark, PURCHASES, rows))
        .result.groupBy("segment")
        .count()
        .collect()
    )
    assert sorted(size for _, size in segments) == [1] * rare_profiles + [
        20_000 - rare_profiles
    ]


def test_segmentation_handles_high_cardinality_and_is_independent_of_partitioning(
    spark,
):
    user_categories = [
        (user, category) for user in range(12_000) for category in (user % 2, user + 10)
    ]
    purchases = create_table_df(
        spark,
        PURCHASES,
        [
            {"user_id": user, "product_category": category}
            for user, category in user_categories
        ],
    )
    segments = customer_segments(purchases, segments=2).result
    assert [
        size
        for *_, size in segments.groupBy("segment", col("user_id") % 2)
        .count()
        .collect()
    ] == [6000] * 2
    assert_same_rows(
        customer_segments(purchases.repartition(3), segments=2).result, segments
    )
