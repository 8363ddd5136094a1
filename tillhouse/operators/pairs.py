"""Exact item co-occurrence counts that avoid generating every pair in very large baskets.

A basket of n items has about n^2 / 2 pairs, so a single wholesale order can dominate the workload. Arrays are
limited to roughly one `block` of items, and upper bounds prune irrelevant pairs from large baskets before they
are generated. `block` affects only execution, never the result.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.relational import (
    anti_join,
    lookup_join,
    semi_join,
    rank_top_n,
    union_all,
)
from tillhouse.sources.scratch import materialize

BLOCK_SIZE = 256


def meets_min_share(part: Column, whole: Column, share: Fraction) -> Column:
    """Check whether `part` is at least `share` of `whole`, using integer arithmetic."""
    return part * share.denominator >= whole * share.numerator


def find_large_baskets(basket_items: DataFrame, block: int) -> DataFrame:
    """Return the baskets with more than `block` items, along with their `size`."""
    return (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > block)
    )


def find_frequent_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    min_share: Fraction = Fraction(0),
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """Find item pairs that co-occur in at least `min_baskets` baskets and `min_share` of the rarer item's baskets.

    `basket_items` must contain distinct (basket, item) rows and is scanned several times. The result has the
    co-occurrence count `baskets` and the structs `a` (the rarer item) and `b`, each with its `item` and its own
    support count `baskets`.
    """

    def meets_thresholds(pair_count: Column) -> Column:
        return (pair_count >= min_baskets) & meets_min_share(
            pair_count, F.col("a.baskets"), min_share
        )

    basket_count = F.col("baskets")
    support = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .where(basket_count >= min_baskets)
    )
    frequent_items = lookup_join(basket_items, support, ["item"], "inner").select(
        "basket", F.struct("baskets", "item").alias("member")
    )
    large_baskets = materialize(find_large_baskets(basket_items, block))
    if large_baskets.isEmpty():
        return _count_pairs(_generate_basket_pairs(frequent_items)).where(
            meets_thresholds(basket_count)
        )

    # If an item needs t co-occurrences, each qualifying pair also occurs outside that item's t - 1 largest baskets
    # (prefix filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006). Its largest baskets are therefore deferred and
    # only probed for candidates found elsewhere. Deferring at most half of t keeps the candidate set small.
    large_basket_items = materialize(
        lookup_join(frequent_items, large_baskets, ["basket"], "inner")
    )
    max_deferred = F.greatest(
        F.lit(min_baskets - 1), F.floor(F.col("a.baskets") * float(min_share) / 2)
    )
    flagged = _flag_largest_baskets(large_basket_items, max_deferred)
    deferred = flagged.where("is_set_aside").select("basket", "a")
    prefix_items = flagged.where(~F.col("is_set_aside")).select(
        "basket", F.col("a").alias("member")
    )
    pairs = _generate_basket_pairs(
        anti_join(frequent_items, large_baskets.select("basket"))
    ).union(_pairs_across(prefix_items, large_basket_items, block))

    deferred_counts = deferred.groupBy("a").agg(F.count("*").alias("unseen"))
    may_qualify = meets_thresholds(basket_count + F.coalesce("unseen", F.lit(0)))
    candidates = materialize(
        lookup_join(_count_pairs(pairs), deferred_counts, ["a"])
        .where(may_qualify)
        .drop("unseen")
    )
    deferred_matches = semi_join(
        deferred.join(candidates, "a"),
        large_basket_items.select("basket", F.col("member").alias("b")),
    )
    return (
        candidates.union(deferred_matches.select("a", "b", F.lit(1)))
        .groupBy("a", "b")
        .agg(F.sum("baskets").alias("baskets"))
        .where(meets_thresholds(basket_count))
    )


def find_top_weighted_pairs(
    basket_items: DataFrame, extra_pairs: DataFrame, limit: int, block: int = BLOCK_SIZE
) -> DataFrame:
    """Find the top `limit` item pairs by the product of their weights, summed over baskets.

    `basket_items` has one positive `weight` per (basket, item) and is scanned several times. `extra_pairs` are
    additional (item_a, item_b, weight) rows to include in the ranking. Ties are broken by ascending item order.

    A pair's weight is bounded by what either item would score with the highest-weighted other item in each of its
    baskets. The items with the highest upper bounds are paired first, and the resulting top-k threshold prunes every
    item with a lower bound. The remaining items are paired within small baskets, while large baskets are only probed
    for candidate pairs. Within large baskets, pairs are generated only for items that could reach the threshold from
    large baskets alone; an item that can only tie must also sort early enough to win the tie-break.
    """
    weight, bound = F.col("weight"), F.col("bound")

    def select_top_pairs(*pair_dfs: DataFrame) -> DataFrame:
        """Rank pairs by their maximum weight across inputs, since an input may hold only a partial sum."""
        deduplicated = (
            union_all([extra_pairs, *pair_dfs])
            .groupBy("item_a", "item_b")
            .agg(F.max(weight).alias("weight"))
        )
        return materialize(
            rank_top_n(deduplicated, limit, "weight", "item_a", "item_b")
        )

    def get_cutoff(top_pairs: DataFrame) -> tuple[int, object]:
        return top_pairs.where(F.col("rank_no") == limit).select(
            "weight", "item_a"
        ).first() or (0, None)

    bounds = materialize(_compute_weight_bounds(basket_items))
    seed_items = F.broadcast(bounds.orderBy(F.desc("bound"), "item").limit(block))
    top_pairs = select_top_pairs(
        _sum_pair_weights(
            _generate_basket_pairs(_filter_members_by_items(basket_items, seed_items))
        )
    )
    threshold, _ = get_cutoff(top_pairs)
    candidate_items = bounds.where(bound >= threshold)
    if candidate_items.count() <= block:
        return top_pairs

    candidate_rows = materialize(
        _filter_members_by_items(basket_items, candidate_items)
    )
    large_baskets = materialize(
        find_large_baskets(candidate_rows, block).select("basket")
    )
    large_basket_items = materialize(
        semi_join(candidate_rows, large_baskets).select("basket", "member.*")
    )
    large_basket_bounds = materialize(_compute_weight_bounds(large_basket_items))
    pairs = _sum_pair_weights(
        _generate_basket_pairs(anti_join(candidate_rows, large_baskets))
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            large_basket_bounds.toDF(f"item_{side}", f"reach_{side}"),
            [f"item_{side}"],
        ).fillna(0, f"reach_{side}")
    candidate_pairs = pairs.where(weight + F.least("reach_a", "reach_b") >= threshold)
    top_pairs = select_top_pairs(
        top_pairs,
        _add_basket_weights(
            materialize(candidate_pairs.select("item_a", "item_b", "weight")),
            large_basket_items,
        ),
    )

    threshold, cutoff_item = get_cutoff(top_pairs)
    eligible_items = large_basket_bounds.where(bound >= threshold)
    left_items = eligible_items.where(
        (bound > threshold) | (F.col("item") <= F.lit(cutoff_item))
    )
    left, right = (
        materialize(_filter_members_by_items(large_basket_items, items))
        for items in (left_items, eligible_items)
    )
    return select_top_pairs(
        top_pairs, _sum_pair_weights(_pairs_across(left, right, block))
    )


def _compute_weight_bounds(basket_items: DataFrame) -> DataFrame:
    """Compute, for each `item`, an upper `bound` on the weight of any pair that contains it."""
    weight = F.col("weight")
    basket_stats = basket_items.groupBy("basket").agg(
        F.max(weight).alias("peak"), F.sum(weight).alias("total")
    )
    return (
        lookup_join(basket_items, basket_stats, ["basket"])
        .groupBy("item")
        .agg(F.sum(weight * F.least("peak", F.col("total") - weight)).alias("bound"))
        .where(F.col("bound") > 0)
    )


def _filter_members_by_items(basket_items: DataFrame, items: DataFrame) -> DataFrame:
    return semi_join(basket_items, items.select("item")).select(
        "basket", F.struct("item", "weight").alias("member")
    )


def _sum_pair_weights(pairs: DataFrame) -> DataFrame:
    by_pair = pairs.groupBy(
        F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b")
    )
    return by_pair.agg(F.sum(F.col("a.weight") * F.col("b.weight")).alias("weight"))


def _add_basket_weights(pairs: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Add the contribution of the baskets in `basket_items` to the weight of each of `pairs`."""
    items_a, items_b = (
        basket_items.toDF("basket", f"item_{side}", f"weight_{side}") for side in "ab"
    )
    cooccurrences = pairs.join(items_a, "item_a").join(items_b, ["basket", "item_b"])
    partial_weights = pairs.union(
        cooccurrences.select("item_a", "item_b", F.col("weight_a") * F.col("weight_b"))
    )
    return partial_weights.groupBy("item_a", "item_b").agg(
        F.sum("weight").alias("weight")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("baskets"))


def _generate_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate all pairs `a` < `b` within each basket. Every basket is assumed to fit in one block."""
    later_members = F.slice("members", F.col("position") + 2, F.size("members"))
    return (
        basket_items.groupBy("basket")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
        .select("members", F.posexplode("members").alias("position", "a"))
        .select("a", F.explode(later_members).alias("b"))
    )


def _pairs_across(left: DataFrame, right: DataFrame, block: int) -> DataFrame:
    """Generate pairs `a` < `b` within baskets of any size, taking `a` from `left` and `b` from `right`.

    Both sides of a basket are hashed into blocks, and each pair of blocks gets its own join key.
    """

    def count_blocks(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("basket").agg(
            F.ceil(F.count("*") / block).alias(f"{side}_blocks")
        )

    block_counts = count_blocks(left, "a").join(count_blocks(right, "b"), "basket")

    def replicate_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        block_id = F.pmod(F.xxhash64("member"), f"{side}_blocks").alias(f"{side}_block")
        return (
            lookup_join(df, block_counts, ["basket"], "inner")
            .groupBy("basket", f"{other_side}_blocks", block_id)
            .agg(F.collect_list("member").alias(f"{side}_members"))
            .withColumn(
                f"{other_side}_block",
                F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)),
            )
        )

    # Block pairs are small but expensive to explode, so set the partition count explicitly to prevent AQE coalescing.
    join_keys = ["basket", "a_block", "b_block"]
    return (
        replicate_blocks(left, "a", "b")
        .join(replicate_blocks(right, "b", "a"), join_keys)
        .repartition(
            int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), *join_keys
        )
        .select(F.explode("a_members").alias("a"), "b_members")
        .select("a", F.explode("b_members").alias("b"))
        .where(F.col("a") < F.col("b"))
    )


def _flag_largest_baskets(basket_items: DataFrame, max_deferred: Column) -> DataFrame:
    """Flag up to `max_deferred` of the largest baskets for each item `a`.

    Baskets are ranked in power-of-two size classes, so the window sees only a few dozen rows even for a hot item.
    """
    binned = basket_items.select(
        "basket", F.col("member").alias("a"), F.ceil(F.log2("size")).alias("size_class")
    )
    cumulative_count = F.sum("held").over(
        Window.partitionBy("a").orderBy(F.desc("size_class"))
    )
    size_class_flags = (
        binned.groupBy("a", "size_class")
        .agg(F.count("*").alias("held"))
        .select(
            "a", "size_class", (cumulative_count <= max_deferred).alias("is_set_aside")
        )
    )
    return lookup_join(binned, size_class_flags, ["a", "size_class"])
