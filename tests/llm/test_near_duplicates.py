"""Tests that the chosen-path similarity join finds the same clusters as an all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    add_dirty_data,
    words_of,
)
from tests.support import create_df, values
from tillhouse.llm.near_duplicates import (
    Forest,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tillhouse.llm.tiles import TiledComparison


def extract_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = words_of(text, lower=True)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size, 0) + bool(words))
    }


def brute_force_clusters(
    texts: list, shingle_size: int, threshold: Fraction
) -> list[tuple]:
    shingles, cluster_ids = [
        extract_shingles(text, shingle_size) for text in texts
    ], list(range(len(texts)))
    for a, b in combinations(cluster_ids, 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and shingles[a]
            and len(shingles[a] & shingles[b])
            >= threshold * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return [
        (doc_id, len(shingles[doc_id]), cluster_id, cluster_id == doc_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def generate_distinct_words(prefix: int, count: int) -> str:
    return " ".join(f"{prefix}-{position}" for position in range(count))


@pytest.mark.parametrize("options", [{}, {"leaf_rows": 4, "tile_weight": 20_000}])
def test_matches_brute_force_on_chains_dense_clusters_and_shared_passages(
    spark, options
):
    chain = [generate_text(0, 200)]
    article = generate_text(1, 200)
    passage = generate_text(2, 150)
    for seed in range(12):
        chain.append(apply_random_edits(chain[-1], seed, 3))
    texts = [
        *reversed(chain),
        *(apply_random_edits(article, seed, 1 + seed % 6) for seed in range(100, 190)),
        *(f"{passage} {generate_text(seed, 60)}" for seed in range(200, 260)),
        *[generate_text(3, 30), generate_text(3, 30).upper()] * 20,
        generate_text(4, 30_000),
        apply_random_edits(generate_text(4, 30_000), 0, 100),
        *EDGE_CASE_TEXTS * 2,
    ]
    clusters_df = near_duplicate_classes(
        add_dirty_data(create_documents_df(spark, texts)), **options
    )
    assert values(clusters_df) == brute_force_clusters(texts, 5, Fraction(4, 5))


def test_deduplicates_pairs_at_threshold_but_not_below(spark):
    texts = [
        generate_distinct_words(prefix, count)
        for prefix in range(600)
        for count in (102, 87 - prefix % 2)
    ]
    corpus_df = add_dirty_data(create_documents_df(spark, texts))
    deduplicated_df = drop_near_duplicates(corpus_df, shingle_words=3, similarity=0.85)
    assert deduplicated_df.columns == corpus_df.columns
    assert values(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in range(1200) if doc_id % 4 != 1
    ]


def generate_template_pages(seed: int) -> list[str]:
    """Generate pages from prefixes of a shared template and a random body, often near the similarity threshold."""
    rng = Random(seed)
    return [
        f"{generate_distinct_words(-1, rng.randint(92, 100))} {generate_distinct_words(rng.randrange(120), rng.randint(8, 30))}"
        for _ in range(240)
    ]


def route_single_group(spark, texts: list[str]) -> tuple[dict[int, int], set[tuple]]:
    """Partition the texts as one group and route every document for cross-partition comparison.

    Return each document's partition and the set of (doc_id, target partition) routes.
    """
    shingle_counts = [
        (0, doc_id, len(extract_shingles(text, 5))) for doc_id, text in enumerate(texts)
    ]
    comparison = TiledComparison(
        create_documents_df(spark, texts).drop("source"),
        5,
        Fraction(4, 5),
        tile_weight=10_000,
    )
    members_df = comparison.parts(
        create_df(spark, "anchor long, doc_id long, n_shingles long", shingle_counts)
    )
    return dict(values(members_df, "doc_id", "part")), set(
        values(comparison.visits(members_df, members_df), "doc_id", "part")
    )


def test_routes_only_near_duplicates_in_group_just_below_threshold(spark):
    pages = [
        f"{generate_distinct_words(-1, 100)} {generate_distinct_words(prefix, 14 + prefix % 5)}"
        for prefix in range(300)
    ]
    partition_by_id, routes = route_single_group(
        spark, [*pages, *(f"{page} and more" for page in pages[:30])]
    )
    duplicate_pairs = [
        pair
        for doc_id in range(30)
        for pair in ((doc_id, doc_id + 300), (doc_id + 300, doc_id))
    ]
    assert len(set(partition_by_id.values())) > 30
    assert routes == {
        (a, partition_by_id[b])
        for a, b in duplicate_pairs
        if partition_by_id[a] != partition_by_id[b]
    }


def test_routes_to_every_partition_containing_a_match(spark):
    texts = generate_template_pages(0)
    partition_by_id, routes = route_single_group(spark, texts)
    shingles = dict(enumerate(extract_shingles(text, 5) for text in texts))
    similar_pairs = [
        (a, b)
        for a in shingles
        for b in shingles
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    required_routes = {
        (a, partition_by_id[b])
        for a, b in similar_pairs
        if partition_by_id[a] != partition_by_id[b]
    }
    assert required_routes and required_routes <= routes


def test_clusters_template_pages_with_repeating_decimal_threshold(spark):
    texts = generate_template_pages(1)
    clusters_df = near_duplicate_classes(
        create_documents_df(spark, texts), similarity=5 / 6, tile_weight=10_000
    )
    assert values(clusters_df) == brute_force_clusters(texts, 5, Fraction(5, 6))


def test_higher_recall_requires_more_trees():
    assert Forest.reaching(0.8, 0.9).trees < Forest.reaching(0.8, 0.9999).trees
    with pytest.raises(ValueError, match="recall"):
        Forest.reaching(0.8, 1)
