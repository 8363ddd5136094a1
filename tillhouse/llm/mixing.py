"""Mix sources by target weight, matching word budgets exactly where whole documents allow it.

Each source is repeated for as many full epochs as fit in its target. Filling the remainder is a subset-sum problem.
It is solved on the histogram of document lengths, which stays small regardless of source size, and a seeded sort
order then selects which documents of each length get an extra copy.

The selection is stored as one cutoff in that order per stratum (source and length), not as a list of documents.
This avoids shuffling text as long as the cutoffs are small enough to broadcast.
"""

from collections.abc import Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import hint_shuffle_hash, deduplicate_by_id, checkpoint_df
from tillhouse.llm.words import Words, slice_batches
from tillhouse.sources.scratch import keeping_only_result

Weights = Mapping[str | None, float]

MAX_SOURCES = 1_000_000
# A broadcast cutoff takes about 120 bytes.
MAX_BROADCAST_CUTOFFS = 1_000_000
# Words initially reserved for the knapsack solver. The rest of the budget is allocated proportionally across lengths.
_KNAPSACK_WORDS = 1 << 14
_DOCUMENTS_PER_SLICE = 512
_STRATUM_KEY = ["source_no", "size"]


def cyclic_weights(
    documents: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> Weights:
    """Assign weights from `cycle` round-robin to the sources, sorted by code point with null last."""
    sources = (
        documents.select(F.col("source").cast("string"))
        .distinct()
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"a mix has at most {MAX_SOURCES} sources")
    names = sorted(
        (row.source for row in sources), key=lambda name: (name is None, name)
    )
    return {name: cycle[i % len(cycle)] for i, name in enumerate(names)}


@keeping_only_result
def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mix of `share` times the total word count.

    The budget is split by weight. Each source is capped at `max_epochs` times its size; any excess is redistributed.
    The output columns are `doc_id`, `source`, `size` (in words), `source_size`, `target` (per source) and `copies`.

    Null is a valid source. Documents whose source is not in `weights` are excluded. A null or blank text has size 0
    and gets one copy per full epoch of its source. Documents of equal length are ordered by `seed` and id, so the
    result is deterministic. Documents are deduplicated with `deduplicate_by_id`; extra columns are ignored.
    """
    sizes = checkpoint_df(_with_document_sizes(documents).drop("document"))
    plan = _with_copy_counts(
        sizes, sizes, weights, share=share, max_epochs=max_epochs, seed=seed
    )
    return plan.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat each document by its `plan_mix` copy count, preserving all columns."""
    sized_documents = _with_document_sizes(documents)
    sizes = checkpoint_df(sized_documents.drop("document"))
    plan = _with_copy_counts(
        sized_documents, sizes, weights, share=share, max_epochs=max_epochs, seed=seed
    )
    return plan.select(F.inline(F.array_repeat("document", F.col("copies"))))


def allocate_budget(
    budget: Fraction, weights: list[float], limits: list[int]
) -> list[Fraction]:
    """Split `budget` by weight, capping each allocation at its limit and redistributing the excess by weight."""
    allocations = [Fraction(0)] * len(weights)
    nonzero_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    remaining_weight = sum(nonzero_weights.values())
    for i in sorted(nonzero_weights, key=lambda i: limits[i] / nonzero_weights[i]):
        allocations[i] = min(
            Fraction(limits[i]), budget * nonzero_weights[i] / remaining_weight
        )
        budget -= allocations[i]
        remaining_weight -= nonzero_weights[i]
    return allocations


def fit_budget(lengths: np.ndarray, available: np.ndarray, budget: int) -> np.ndarray:
    """Return document quotas for the ascending `lengths` that total `budget` words, or close to it.

    Most of the budget is allocated proportionally, which preserves the source's length distribution. A bounded
    knapsack fills the remainder, and is retried with more of the budget if it finds no exact fit.
    """
    total_words = int(lengths @ available)
    length_gcd = int(np.gcd.reduce(lengths))
    knapsack_budget = _KNAPSACK_WORDS
    while True:
        quotas = _allocate_proportionally(
            lengths, available, Fraction(max(budget - knapsack_budget, 0), total_words)
        )
        quotas += _solve_knapsack(
            lengths, available - quotas, budget - int(lengths @ quotas)
        )
        if 2 * abs(
            int(lengths @ quotas) - budget
        ) <= length_gcd or knapsack_budget >= min(budget, 64 * lengths[-1]):
            return quotas
        knapsack_budget *= 8


def _allocate_proportionally(
    lengths: np.ndarray, available: np.ndarray, share: Fraction
) -> np.ndarray:
    """Allocate `share` of each length's documents, longest first, carrying leftover words to the next length."""
    quotas = np.zeros_like(available)
    remaining_words = Fraction(0)
    for i in reversed(range(len(lengths))):
        length, count = int(lengths[i]), int(available[i])
        remaining_words += share * length * count
        quotas[i] = min(count, remaining_words // length)
        remaining_words -= length * int(quotas[i])
    return quotas


def _solve_knapsack(
    lengths: np.ndarray, available: np.ndarray, budget: int
) -> np.ndarray:
    """Return the document quotas whose word total is closest to `budget`, preferring the smaller total on ties.

    Bit s of `reachable` is set if a subset sums to s. Each length's documents are split into bundles of 1, 2, 4 and
    so on. Lengths are visited in a fixed random order, so stopping at the first exact fit adds no length bias.
    """
    bundles = []
    reachable = 1
    range_mask = (2 << 2 * budget) - 1
    first_bundle = np.zeros(2 * budget + 1, np.int32)
    for i in np.random.default_rng(0).permutation(len(lengths)):
        length, count = int(lengths[i]), 1
        remaining_docs = min(int(available[i]), 2 * budget // length)
        while remaining_docs and not reachable >> budget & 1:
            count = min(count, remaining_docs)
            newly_reachable = reachable << length * count & range_mask & ~reachable
            first_bundle[_find_set_bits(newly_reachable)] = len(bundles)
            bundles.append((i, count))
            reachable = reachable | newly_reachable
            remaining_docs = remaining_docs - count
            count = 2 * count
    sums = _find_set_bits(reachable)
    remaining_words = sums[np.argmin(np.abs(sums - budget))]
    quotas = np.zeros_like(available)
    while remaining_words:
        i, count = bundles[first_bundle[remaining_words]]
        quotas[i] += count
        remaining_words -= lengths[i] * count
    return quotas


def _find_set_bits(bits: int) -> np.ndarray:
    data = np.frombuffer(bits.to_bytes(bits.bit_length() // 8 + 1, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(data, bitorder="little"))


def _with_document_sizes(documents: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `source` and `size`, plus the original row as a `document` struct."""

    @F.arrow_udf("long")
    def word_count(texts: pa.Array) -> pa.Array:
        counts = [
            Words.of(batch["text"]).counts
            for batch in slice_batches([pa.record_batch({"text": texts})])
        ]
        return pa.array(np.concatenate([np.empty(0, np.int64), *counts]))

    size_col = word_count(F.col("text").cast("string")).alias("size")
    document_col = F.struct("*").alias("document")
    return deduplicate_by_id(documents).select(
        "doc_id", F.col("source").cast("string"), size_col, document_col
    )


def _with_copy_counts(
    rows: DataFrame,
    sizes: DataFrame,
    weights: Weights,
    *,
    share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Plan a mix from the checkpointed `sizes`, and add `copies` and the source target columns to the sized `rows`."""
    if min(weights.values(), default=0) < 0 or share < 0:
        raise ValueError("weights and share cannot be negative")
    source_targets = _compute_source_targets(sizes, weights, share, max_epochs)
    join_condition = F.col("source").eqNullSafe(F.col("name"))
    sizes = sizes.join(source_targets, join_condition)
    length_counts = (
        sizes.where("size > 0")
        .groupBy("source_no", "rest", "size")
        .agg(F.count("*").alias("available"))
    )
    quotas = length_counts.groupBy("source_no").applyInArrow(
        _compute_quotas, "source_no long, size long, available long, quota long"
    )
    cutoffs = checkpoint_df(_compute_cutoffs(sizes, checkpoint_df(quotas), seed))
    cutoffs = (
        F.broadcast(cutoffs)
        if cutoffs.count() <= MAX_BROADCAST_CUTOFFS
        else hint_shuffle_hash(cutoffs)
    )
    copies = F.col("epochs") + F.when(
        _sampling_key(seed) <= F.col("cutoff"), 1
    ).otherwise(0)
    return (
        rows.join(source_targets, join_condition)
        .join(cutoffs, _STRATUM_KEY, "left")
        .withColumn("copies", copies.cast("int"))
    )


def _compute_source_targets(
    sizes: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Return one row per source in `weights`, with its target split into full `epochs` and leftover words (`rest`)."""
    spark = sizes.sparkSession
    names = spark.createDataFrame(
        pa.table({"name": pa.array(list(weights), pa.string())})
    )
    matched_sizes = sizes.join(
        F.broadcast(names), F.col("source").eqNullSafe(F.col("name"))
    )
    size_by_source = dict(matched_sizes.groupBy("source").agg(F.sum("size")).collect())
    totals = [size_by_source.get(name, 0) for name in weights]
    targets = allocate_budget(
        Fraction(share) * sum(totals),
        list(weights.values()),
        [max_epochs * size for size in totals],
    )
    epoch_splits = [
        divmod(round(target), max(size, 1))
        for target, size in zip(targets, totals, strict=True)
    ]
    columns = {
        "name": pa.array(list(weights), pa.string()),
        "source_no": pa.array(range(len(totals)), pa.int64()),
        "source_size": pa.array(totals, pa.int64()),
        "target": pa.array(map(float, targets), pa.float64()),
        "epochs": pa.array((epochs for epochs, _ in epoch_splits), pa.int64()),
        "rest": pa.array((remainder for _, remainder in epoch_splits), pa.int64()),
    }
    return F.broadcast(spark.createDataFrame(pa.table(columns)))


def _compute_quotas(lengths: pa.Table) -> pa.Table:
    lengths = lengths.sort_by("size")
    quotas = fit_budget(
        lengths["size"].to_numpy(),
        lengths["available"].to_numpy(),
        lengths["rest"][0].as_py(),
    )
    return (
        lengths.select(["source_no", "size", "available"])
        .append_column("quota", pa.array(quotas))
        .filter(quotas > 0)
    )


def _sampling_key(seed: int) -> Column:
    """Build the sort key for a stratum's `available` documents: a small hash slice, then the hash, then the id."""
    doc_hash = F.xxhash64("doc_id", F.lit(seed))
    num_slices = F.ceil(F.col("available") / _DOCUMENTS_PER_SLICE)
    return F.struct(
        F.pmod(doc_hash, num_slices).alias("slice"), doc_hash.alias("draw"), "doc_id"
    )


def _compute_cutoffs(sizes: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Find the sampling key at which each stratum reaches its quota. Only the slice containing it is ranked."""
    candidates = sizes.join(quotas, _STRATUM_KEY).select(
        *_STRATUM_KEY, "available", "quota", _sampling_key(seed).alias("cutoff")
    )
    candidates = candidates.withColumn("slice", F.col("cutoff.slice"))
    slice_key = [*_STRATUM_KEY, "slice"]
    preceding_count = F.sum("count").over(
        Window.partitionBy(_STRATUM_KEY).orderBy("slice")
    ) - F.col("count")
    slice_counts = (
        candidates.groupBy(*slice_key, "quota")
        .count()
        .withColumn("wanted", F.col("quota") - preceding_count)
    )
    cutoff_slices = slice_counts.where(
        F.col("wanted").between(1, F.col("count"))
    ).select(*slice_key, "wanted")
    rank = F.row_number().over(Window.partitionBy(slice_key).orderBy("cutoff"))
    ranked = candidates.join(cutoff_slices, slice_key).withColumn("place", rank)
    return ranked.where("place = wanted").select(*_STRATUM_KEY, "available", "cutoff")
