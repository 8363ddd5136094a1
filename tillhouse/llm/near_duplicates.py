"""Near-duplicate detection by a chosen-path set similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

Documents are first deduplicated by shingle set. In each of several independent trees, a node splits on its own
choice of a few MinHash values, so similar sets tend to share a child. A node becomes a leaf when it is small, or
when splitting no longer shrinks it enough. Its members are then compared pairwise on their full sets; see `tiles`.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillhouse.llm.arrays import list_array
from tillhouse.llm.frames import (
    hint_shuffle_hash,
    deduplicate_by_id,
    checkpoint_df,
    select_document_texts,
)
from tillhouse.llm.tiles import TiledComparison
from tillhouse.llm.words import shingle_sets, slice_batches
from tillhouse.operators.components import connected_components
from tillhouse.operators.relational import lookup_join
from tillhouse.sources.scratch import keeping_only_result

_SHINGLES_PER_STEP = 2_048


@dataclass(frozen=True)
class Forest:
    """Forest parameters. Each branch uses `step` MinHash values; roots have one branch and other nodes `branches`."""

    trees: int
    step: int
    branches: int

    @classmethod
    def reaching(cls, similarity: float, recall: float) -> "Forest":
        """Size a forest so two sets at `similarity` share a path of any depth with probability at least `recall`."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError(
                "similarity must be above 0 and at most 1, and recall between 0 and 1"
            )
        similarity = min(similarity, 0.95)
        step = max(round(log(0.45) / log(similarity)), 1)
        collision_prob = similarity**step
        branches = ceil(1.5 / collision_prob)
        survival_prob = 1.0
        for _ in range(200):
            survival_prob = 1 - (1 - collision_prob * survival_prob) ** branches
        return cls(
            ceil(log(1 - recall) / log(1 - collision_prob * survival_prob)),
            step,
            branches,
        )

    @property
    def tokens(self) -> int:
        return max(self.trees * self.step, 128)

    def first_nodes(self) -> Column:
        """Generate one initial node id per tree, each hashed from a disjoint band of the MinHash signature."""
        bands = (
            F.slice("tokens", tree * self.step + 1, self.step)
            for tree in range(self.trees)
        )
        return F.explode(
            F.array(*(F.xxhash64(F.lit(tree), band) for tree, band in enumerate(bands)))
        )

    def child_nodes(self) -> Column:
        def select_minhashes(branch: int) -> list[Column]:
            indices = (
                F.pmod(F.hash("node", F.lit(branch), F.lit(i)), self.tokens)
                for i in range(self.step)
            )
            return [F.get("tokens", index) for index in indices]

        children = (
            F.xxhash64("node", F.lit(branch), *select_minhashes(branch))
            for branch in range(self.branches)
        )
        return F.explode(F.array(*children))


@keeping_only_result
def near_duplicate_classes(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.9999,
    leaf_rows: int = 256,
    tile_weight: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (its component's minimum id) and `kept` flag.

    Two documents share an edge if their ASCII-lowercased `shingle_words`-word shingle sets meet the Jaccard
    `similarity` threshold. There are no false positives, and each edge is found with probability at least `recall`.

    A shorter text forms a single shingle. A null or blank text has no shingles and matches nothing. Texts may have
    any length. Documents are deduplicated with `deduplicate_by_id`, and extra columns are ignored.
    """
    forest = Forest.reaching(similarity, recall)
    texts = select_document_texts(documents)
    compute_signatures = partial(
        _compute_minhash_signatures, shingle_words, forest.tokens, seed
    )
    signatures = checkpoint_df(
        texts.mapInArrow(
            compute_signatures,
            "doc_id long, n_shingles long, digest binary, tokens array<int>",
        )
    )
    by_shingle_set = signatures.where("n_shingles > 0").groupBy(
        "digest", "n_shingles", "tokens"
    )
    representatives = checkpoint_df(by_shingle_set.agg(F.min("doc_id").alias("doc_id")))

    candidate_groups = _merge_leaves_by_anchor(
        _build_leaves(representatives, forest, leaf_rows)
    )
    texts = checkpoint_df(
        texts.join(
            hint_shuffle_hash(candidate_groups.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
    )
    comparison = TiledComparison(
        texts, shingle_words, Fraction(similarity).limit_denominator(), tile_weight
    )
    components = connected_components(comparison.links(candidate_groups))
    clusters = representatives.select("digest", F.col("doc_id").alias("node")).join(
        components, "node", "left"
    )
    clusters = lookup_join(signatures, clusters, ["digest"])
    component_id = F.coalesce("component", "node", "doc_id")
    is_canonical = F.col("doc_id") == component_id
    return clusters.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the document with the minimum id in each `near_duplicate_classes` cluster, preserving all columns."""
    duplicate_ids = checkpoint_df(
        near_duplicate_classes(documents, **options).where("NOT kept").select("doc_id")
    )
    documents = deduplicate_by_id(documents)
    return documents.join(
        hint_shuffle_hash(duplicate_ids),
        documents["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def _build_leaves(signatures: DataFrame, forest: Forest, leaf_rows: int) -> DataFrame:
    """Build the trees level by level and return the members of every leaf with more than one document.

    A node that retains as much of its parent as matching sets would is a dense cluster of near duplicates, which
    further splits would only replicate. Every other node shrinks by a constant factor, so depth is logarithmic in size.
    """
    members = signatures.select(
        "doc_id", "n_shingles", forest.first_nodes().alias("node")
    )
    members = members.withColumn("parent_size", F.lit(None))
    is_dense_cluster = F.coalesce(
        F.col("size") >= 0.4 * F.col("parent_size"), F.lit(False)
    )
    levels = []
    while True:
        node_sizes = (
            members.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        )
        level = lookup_join(members, hint_shuffle_hash(node_sizes), ["node"], "inner")
        level = level.withColumn(
            "is_leaf", (F.col("size") <= leaf_rows) | is_dense_cluster
        )
        levels.append(checkpoint_df(level.drop("parent_size")))
        non_leaf_members = levels[-1].where("NOT is_leaf")
        if non_leaf_members.isEmpty():
            return reduce(DataFrame.union, levels).where("is_leaf")
        active_ids = hint_shuffle_hash(non_leaf_members.select("doc_id").distinct())
        signatures = checkpoint_df(
            signatures.select("doc_id", "tokens").join(
                active_ids, "doc_id", "left_semi"
            )
        )
        members = non_leaf_members.join(signatures, "doc_id").select(
            "doc_id",
            "n_shingles",
            forest.child_nodes().alias("node"),
            F.col("size").alias("parent_size"),
        )


def _merge_leaves_by_anchor(leaves: DataFrame) -> DataFrame:
    """Merge leaves with the same `anchor` (most central member), since leaves overlap heavily across trees."""
    centrality = leaves.groupBy("doc_id").agg(F.sum("size").alias("company"))
    most_central = F.min_by("doc_id", F.struct(-F.col("company"), "doc_id"))
    anchors = (
        leaves.join(centrality, "doc_id")
        .groupBy("node")
        .agg(most_central.alias("anchor"))
    )
    return checkpoint_df(
        lookup_join(leaves, anchors, ["node"])
        .select("anchor", "doc_id", "n_shingles")
        .distinct()
    )


def _compute_minhash_signatures(
    width: int, tokens: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Multiplying by an odd number permutes the 32-bit integers.
    permutations = np.random.default_rng(seed).integers(
        1 << 32, size=(tokens, 1), dtype=np.uint32
    ) | np.uint32(1)
    for batch in slice_batches(batches):
        doc_shingles = shingle_sets(batch["text"], width)
        signatures = np.full(
            (len(doc_shingles), tokens), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(signatures, doc_shingles, strict=True):
            for start in range(0, len(shingles), _SHINGLES_PER_STEP):
                chunk = shingles[start : start + _SHINGLES_PER_STEP].astype(np.uint32)
                np.minimum(signature, (permutations * chunk).min(axis=1), out=signature)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, doc_shingles), pa.int64()),
                "digest": pa.array(map(xxh3_128_digest, doc_shingles), pa.binary()),
                "tokens": list_array(
                    signatures.view(np.int32).ravel(),
                    tokens * np.arange(len(doc_shingles) + 1),
                ),
            }
        )
