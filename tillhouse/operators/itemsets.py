"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so a few large overlapping baskets make it enumerate exponentially many
itemsets. This module uses a level-wise search instead, and only extends an itemset with items that form a
frequent pair with each of its members.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.pairs import (
    BLOCK_SIZE,
    find_frequent_pairs,
    find_large_baskets,
)
from tillhouse.operators.relational import anti_join, lookup_join, semi_join, union_all
from tillhouse.sources.scratch import materialize


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return all itemsets of up to `max_size` items that occur in at least `min_baskets` baskets, with `items` sorted.

    `basket_items` must contain distinct (basket, item) rows and is scanned several times.
    """

    def count_frequent(occurrences: DataFrame) -> DataFrame:
        return (
            occurrences.groupBy("items")
            .agg(F.count("*").alias("baskets"))
            .where(F.col("baskets") >= min_baskets)
        )

    levels = [count_frequent(basket_items.select(F.array("item").alias("items")))]
    if max_size >= 2:
        pairs = materialize(
            find_frequent_pairs(basket_items, min_baskets, block=block_size)
        )
        levels.append(
            pairs.select(F.array("a.item", "b.item").alias("items"), "baskets")
        )
    if max_size >= 3:
        # An item's extensions are only the more frequent items it pairs with. So each itemset is generated once, from
        # its rarest item, and list length is bounded by the number of frequent items: at most row count / `min_baskets`.
        extensions = pairs.groupBy("a.item").agg(
            F.collect_list("b.item").alias("partners")
        )
        paired_items = semi_join(
            basket_items, levels[-1].select(F.explode("items").alias("item")).distinct()
        )
        prefixes = _build_singleton_itemsets(paired_items, extensions, block_size)
        for _ in range(3, max_size + 1):
            prefixes = materialize(
                semi_join(
                    _extend_itemsets(prefixes, extensions), levels[-1].select("items")
                )
            )
            levels.append(count_frequent(_explode_candidates(prefixes)))
    return union_all(levels).withColumn("items", F.sort_array("items"))


def _build_singleton_itemsets(
    basket_items: DataFrame, extensions: DataFrame, block_size: int
) -> DataFrame:
    """Build a singleton itemset per item occurrence, with its candidate extensions in the same basket as `options`."""
    large_baskets = find_large_baskets(basket_items, block_size).select("basket")
    # Collect each small basket into an array and intersect it with each item's extensions.
    small_basket_items = (
        anti_join(basket_items, large_baskets)
        .groupBy("basket")
        .agg(F.collect_list("item").alias("others"))
        .where(F.size("others") > 2)
        .select(F.explode("others").alias("item"), "others")
    )
    small_basket_candidates = lookup_join(
        small_basket_items, extensions, ["item"], "inner"
    ).select("item", F.array_intersect("partners", "others").alias("options"))
    # Keep large baskets as rows and semi-join each item's extensions against the basket.
    large_basket_items = semi_join(basket_items, large_baskets)
    candidate_pairs = lookup_join(
        large_basket_items, extensions, ["item"], "inner"
    ).withColumn("partner", F.explode("partners"))
    matched_pairs = semi_join(
        candidate_pairs,
        large_basket_items.select("basket", F.col("item").alias("partner")),
    )
    large_basket_candidates = (
        matched_pairs.groupBy("basket", "item")
        .agg(F.collect_list("partner").alias("options"))
        .drop("basket")
    )
    return small_basket_candidates.union(large_basket_candidates).select(
        F.array("item").alias("items"), "options"
    )


def _explode_candidates(prefixes: DataFrame) -> DataFrame:
    """Explode `options` into one row per candidate `item` and append that item to the itemset."""
    exploded_df = prefixes.withColumn("item", F.explode("options"))
    return exploded_df.withColumn("items", F.array_append("items", F.col("item")))


def _extend_itemsets(prefixes: DataFrame, extensions: DataFrame) -> DataFrame:
    """Extend each itemset by one item, keeping only the results that can be extended further."""
    return (
        lookup_join(
            _explode_candidates(prefixes.where(F.size("options") > 1)),
            extensions,
            ["item"],
            "inner",
        )
        .select("items", F.array_intersect("partners", "options").alias("options"))
        .where(F.size("options") > 0)
    )
