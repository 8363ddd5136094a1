"""Market basket analysis. No invoice is excluded because of its size."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import cast_decimals_to_double
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.pairs import (
    find_frequent_pairs,
    find_top_weighted_pairs,
    meets_min_share,
)
from tillhouse.operators.relational import lookup_join
from tillhouse.plans.star import open_star
from tillhouse.sources.scratch import keeping_only_result, materialize

# Prefixes that encode a null description as a regular item that sorts last.
_NAMED, _NAMELESS = "0", "1"


def top_product_pairs(
    sales: DataFrame, products: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the pairs of product descriptions whose lines co-occur most often on an invoice.

    Two lines of one product and three of another count as six pairs. Distinct products with the same description
    also form a pair, but a product is never paired with itself.
    """
    item = F.coalesce(F.concat(F.lit(_NAMED), "product_description"), F.lit(_NAMELESS))
    line_counts = sales.groupBy(F.col("invoice_id").alias("basket"), "product_id").agg(
        F.count("*").alias("lines")
    )
    lines = F.col("lines")
    same_item_pair_count = F.shiftright(
        F.sum(lines) * F.sum(lines) - F.sum(lines * lines), 1
    )
    basket_items = materialize(
        lookup_join(
            line_counts,
            products.select("product_id", item.alias("item")),
            ["product_id"],
            "inner",
        )
        .groupBy("basket", "item")
        .agg(F.sum(lines).alias("weight"), same_item_pair_count.alias("own_pairs"))
    )
    same_item_pairs = (
        basket_items.where(F.col("own_pairs") > 0)
        .groupBy("item")
        .agg(F.sum("own_pairs").alias("weight"))
    )
    top_pairs = find_top_weighted_pairs(
        basket_items,
        same_item_pairs.select("item", "item", "weight").toDF(
            "item_a", "item_b", "weight"
        ),
        limit,
    )
    descriptions = {
        name: F.when(F.col(name) != _NAMELESS, F.substr(name, F.lit(2)))
        for name in ("item_a", "item_b")
    }
    return top_pairs.withColumns(descriptions).withColumnRenamed("weight", "frequency")


def association_rules(
    sales: DataFrame, min_baskets: int = 5, min_confidence: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Return pairwise association rules for cross-selling, with support, confidence and lift."""
    basket_items = _build_basket_members(sales)
    directions = (
        F.struct(F.col(x).alias("premise"), F.col(y).alias("conclusion"))
        for x, y in ("ab", "ba")
    )
    pair_baskets = F.col("baskets")
    total_baskets = F.col("all_baskets")
    confidence = pair_baskets / F.col("premise.baskets")
    # Confidence is highest with the rarer product as the antecedent, so pruning on that direction loses no rules.
    return (
        find_frequent_pairs(basket_items, min_baskets, min_confidence)
        .select("baskets", F.inline(F.array(*directions)))
        .where(meets_min_share(pair_baskets, F.col("premise.baskets"), min_confidence))
        .withColumn("all_baskets", _count_baskets(basket_items).scalar())
        .select(
            F.col("premise.item").alias("if_product"),
            F.col("conclusion.item").alias("then_product"),
            "baskets",
            (pair_baskets / total_baskets).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("conclusion.baskets") / total_baskets)).alias("lift"),
        )
    )


def frequent_product_sets(
    sales: DataFrame,
    max_size: int = 4,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 2000),
) -> DataFrame:
    """Return the product itemsets that appear in at least `min_baskets` baskets and meet `min_support`."""
    basket_items = _build_basket_members(sales)
    (total_baskets,) = _count_baskets(basket_items).first()
    itemsets = find_frequent_itemsets(
        basket_items, max(min_baskets, math.ceil(total_baskets * min_support)), max_size
    )
    return itemsets.select(
        F.col("items").alias("product_ids"),
        F.size("items").alias("set_size"),
        "baskets",
    )


def affinity_groups(
    sales: DataFrame, min_baskets: int = 3, min_jaccard: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Assign each product to its connected component in the co-purchase graph.

    Two products share an edge if they co-occur in at least `min_baskets` baskets and their Jaccard similarity
    is at least `min_jaccard`. Each group is identified by its smallest product ID.
    """
    basket_items = _build_basket_members(sales)
    # A Jaccard similarity of j implies that at least 2j / (1 + j) of the rarer product's baskets contain both.
    pairs = find_frequent_pairs(
        basket_items, min_baskets, 2 * min_jaccard / (1 + min_jaccard)
    )
    union_size = F.col("a.baskets") + F.col("b.baskets") - F.col("baskets")
    similar_pairs = pairs.where(
        meets_min_share(F.col("baskets"), union_size, min_jaccard)
    )
    edges = materialize(similar_pairs.select("a.item", "b.item").toDF("a", "b"))

    degrees = (
        edges.select(F.explode(F.array("a", "b")).alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("links"))
    )
    components = connected_components(edges)
    component_sizes = components.groupBy("component").agg(
        F.count("*").alias("group_size")
    )
    return (
        basket_items.select(F.col("item").alias("node"))
        .distinct()
        .join(
            lookup_join(components, component_sizes, ["component"]).join(
                degrees, "node"
            ),
            "node",
            "left",
        )
        .select(
            "node",
            F.coalesce("component", "node").alias("group_id"),
            "group_size",
            "links",
        )
        .withColumnRenamed("node", "product_id")
        .fillna({"group_size": 1, "links": 0})
    )


def sample_invoices(sales: DataFrame, sample_size: int = 2000) -> DataFrame:
    """Return a deterministic sample of complete invoices, selecting the IDs with the lowest MD5 hashes."""
    sampled_ids = (
        sales.select("invoice_id")
        .distinct()
        .orderBy(F.md5("invoice_id"), "invoice_id")
        .limit(sample_size)
    )
    invoices = (
        sales.join(F.broadcast(sampled_ids), "invoice_id")
        .groupBy("invoice_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sort_array(F.collect_set("product_id")).alias("product_ids"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    return cast_decimals_to_double(invoices)


def _build_basket_members(sales: DataFrame) -> DataFrame:
    return materialize(
        sales.select("invoice_id", "product_id").toDF("basket", "item").distinct()
    )


def _count_baskets(basket_items: DataFrame) -> DataFrame:
    return basket_items.select(F.count_distinct("basket"))


@keeping_only_result
def kpi_market_basket(spark: SparkSession, path: str) -> DataFrame:
    """Report the five product pairs most often bought on the same invoice."""
    star = open_star(spark, path).keeping(
        "invoice_id", "product_id", "product_description", "source_channel"
    )
    return top_product_pairs(star.lines(), star.products())


@keeping_only_result
def basket_association_rules(spark: SparkSession, path: str) -> DataFrame:
    """Report association rules with at least five supporting baskets and at least 10% confidence."""
    return association_rules(open_star(spark, path).lines())


@keeping_only_result
def frequent_itemsets(spark: SparkSession, path: str) -> DataFrame:
    """Report all frequent itemsets of up to four products."""
    return frequent_product_sets(open_star(spark, path).lines())


@keeping_only_result
def product_affinity_groups(spark: SparkSession, path: str) -> DataFrame:
    """Report groups of products linked directly or transitively by co-purchases."""
    return affinity_groups(open_star(spark, path).lines())


@keeping_only_result
def invoice_sample(spark: SparkSession, path: str) -> DataFrame:
    """Sample 2,000 complete invoices for exploratory basket analysis."""
    return sample_invoices(
        open_star(spark, path)
        .keeping("invoice_id", "product_id", "total_amount")
        .lines()
    )
