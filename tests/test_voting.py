"""Test the top-voted items not already in each basket against a brute-force vote count."""

import random
from collections import Counter

from tallyworks.operators.voting import get_top_voted_items
from tests.support import assert_same_rows, create_df


def test_top_items_are_exact_with_ties_items_without_votes_and_large_baskets(
    spark, either_scale
):
    rng = random.Random(0)
    baskets = [{0, *rng.sample(range(40), rng.randrange(6))} for _ in range(60)] + [
        {500},
        set(range(30)),
    ]
    votes = [
        (item, partner, rng.choice([0, 1, 300]))
        for item in range(35)
        for partner in rng.sample(range(40), 4)
    ]
    expected = []
    for basket_id, items in enumerate(baskets):
        totals = Counter()
        for item, partner, vote_count in votes:
            if item in items and partner not in items:
                totals[partner] += vote_count
        top_items = sorted(totals, key=lambda item: (-totals[item], item))[:5]
        expected += [(basket_id, rank, item) for rank, item in enumerate(top_items, 1)]

    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    basket_items_df = create_df(spark, basket_items, "basket bigint, item bigint")
    assert_same_rows(
        get_top_voted_items(
            basket_items_df,
            create_df(spark, votes, "item long, partner long, votes long"),
            5,
        ),
        expected,
    )
