"""Check pairs, itemsets and connected components against brute force, across large-basket thresholds."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tests.support import create_df, sort_rows, values
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.pairs import find_frequent_pairs, find_top_weighted_pairs
from tillhouse.reports.baskets import top_product_pairs

ITEMS = [f"item {i:02d}" for i in range(24)]
# At this block size, about a third of the random baskets count as large.
SMALL_BLOCK_SIZE = 4


def generate_baskets(seed: int) -> list[Counter]:
    """Generate baskets of weighted items, skewed toward the first items. Two baskets contain all or most items."""
    rng = Random(seed)
    popularity = [1 / rank for rank in range(1, len(ITEMS) + 1)]
    baskets = [
        Counter(rng.choices(ITEMS, popularity, k=rng.choice([1, 2, 3, 5, 8, 14])))
        for _ in range(70)
    ]
    return [*baskets, Counter(ITEMS), Counter(ITEMS[3:])]


def create_basket_items_df(spark, baskets: list[Counter]):
    rows = [
        (basket_id, item, weight)
        for basket_id, basket in enumerate(baskets)
        for item, weight in basket.items()
    ]
    return create_df(spark, "basket int, item string, weight bigint", rows)


def count_itemsets(baskets: list[Counter], *sizes: int) -> Counter:
    return Counter(
        items
        for basket in baskets
        for size in sizes
        for items in combinations(sorted(basket), size)
    )


@pytest.mark.parametrize(
    ("min_baskets", "min_share", "block"),
    [
        (3, Fraction(0), 100),
        (4, Fraction(0), SMALL_BLOCK_SIZE),
        (1, Fraction(2, 5), SMALL_BLOCK_SIZE),
    ],
)
def test_frequent_pairs(spark, min_baskets, min_share, block):
    baskets = generate_baskets(min_baskets)
    item_support = count_itemsets(baskets, 1)
    expected = {
        pair: pair_support
        for pair, pair_support in count_itemsets(baskets, 2).items()
        if pair_support
        >= max(min_baskets, min_share * min(item_support[item,] for item in pair))
    }
    actual = find_frequent_pairs(
        create_basket_items_df(spark, baskets).drop("weight"),
        min_baskets,
        min_share,
        block,
    ).collect()
    assert {
        tuple(sorted([row.a.item, row.b.item])): row.baskets for row in actual
    } == expected
    assert len(actual) == len(expected) > 20


@pytest.mark.parametrize(("limit", "block"), [(3, 100), (1, 8), (40, SMALL_BLOCK_SIZE)])
def test_top_weighted_pairs(spark, limit, block):
    baskets = generate_baskets(limit)
    weights = Counter({("rival", "rival"): 60})
    for basket in baskets:
        weights.update(
            {(a, b): basket[a] * basket[b] for a, b in combinations(sorted(basket), 2)}
        )
    top_pairs = sorted(weights.items(), key=lambda entry: (-entry[1], entry[0]))[:limit]
    extra_pairs_df = create_df(
        spark, "item_a string, item_b string, weight bigint", [("rival", "rival", 60)]
    )
    actual_df = find_top_weighted_pairs(
        create_basket_items_df(spark, baskets), extra_pairs_df, limit, block
    )
    assert values(actual_df) == [
        (rank, *pair, weight) for rank, (pair, weight) in enumerate(top_pairs, 1)
    ]


@pytest.mark.parametrize("block", [100, SMALL_BLOCK_SIZE])
def test_frequent_itemsets(spark, block):
    baskets = generate_baskets(block)
    expected = [
        (list(items), count)
        for items, count in count_itemsets(baskets, 1, 2, 3, 4).items()
        if count >= 4
    ]
    assert values(
        find_frequent_itemsets(
            create_basket_items_df(spark, baskets).drop("weight"), 4, 4, block
        )
    ) == sort_rows(expected)
    assert max(len(items) for items, _ in expected) == 4


def test_connected_components_handles_long_chains_and_stars(spark):
    chain = Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((150, leaf) for leaf in range(100, 140)),
        (200, 201),
        (201, 200),
    ]
    components = {0: chain, 100: [150, *range(100, 140)], 200: [200, 201]}
    actual_df = connected_components(
        create_df(spark, "a int, b int", [*edges, (300, 300)])
    )
    assert values(actual_df) == sorted(
        (node, min_node) for min_node, nodes in components.items() for node in nodes
    )


def test_products_with_same_name_are_paired_and_null_names_sort_last(spark):
    products_df = create_df(
        spark,
        "product_id string, product_description string",
        [("A", "MUG"), ("B", "MUG"), ("C", None)],
    )
    sales_df = create_df(
        spark,
        "invoice_id string, product_id string",
        zip("1111112", "AABBBCC", strict=True),
    )
    assert values(top_product_pairs(sales_df, products_df)) == [
        (1, "MUG", "MUG", 6),
        (2, "MUG", None, 5),
    ]
