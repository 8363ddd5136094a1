"""Exact substring deduplication using the compacted de Bruijn graph of a corpus.

Every window of k words is an edge, from its first k - 1 words to its last k - 1 words.

1. A filter on short fingerprints finds candidate duplicate edges, with no false negatives.
2. Runs of candidate edges form passages. The graph is built from the deduplicated passages.
3. A node is a junction if it has several distinct incoming or outgoing edges. Joining passages to the junctions
   splits them into nonbranching paths, so a path of any length is compacted in one step.
4. A path is repeated if its exact words occur at least twice in the corpus. This also drops the false positives.

All occurrences of an edge lie in identical paths, since they would otherwise diverge at a junction. The repeated
paths therefore cover exactly the repeated windows.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import combine_hashes, find_run_offsets
from tillhouse.llm.frames import (
    hint_shuffle_hash,
    merge_spans,
    checkpoint_df,
    select_document_texts,
)
from tillhouse.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    Buckets,
    concat_records,
    unpack_buckets,
)
from tillhouse.llm.words import Words, slice_batches, window_hashes
from tillhouse.operators.relational import semi_join
from tillhouse.sources.scratch import keeping_only_result

_PASSAGE_SCHEMA = "doc_id long, first long, end long, text binary"
_BYTES_PER_WORD = 6
_FINGERPRINT = np.uint64(0xFFFFFFFF)


@keeping_only_result
def repeated_spans(documents: DataFrame, window: int = 35) -> DataFrame:
    """Return the spans covered by windows of `window` words that occur more than once, within or across documents.

    Each row has a `doc_id` and the half-open word range from `first` to `end`. A document's spans may overlap.
    Null, blank and short texts have no windows. Documents are first deduplicated with `deduplicate_by_id`.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    texts = select_document_texts(documents)
    passages = texts.join(
        _group_spans_by_document(_find_candidate_spans(texts, window)), "doc_id"
    ).mapInArrow(_extract_passages, _PASSAGE_SCHEMA)
    occurrences = checkpoint_df(
        passages.select(
            "doc_id",
            F.col("first").alias("offset"),
            "text",
            _text_digest().alias("passage"),
        )
    )
    repeated_ranges = _find_repeated_ranges(occurrences, window)
    matches = occurrences.select("doc_id", "offset", "passage").join(
        checkpoint_df(repeated_ranges), "passage"
    )
    return checkpoint_df(
        matches.select(
            "doc_id",
            *(
                (F.col("offset") + F.col(bound)).alias(bound)
                for bound in ("first", "end")
            )
        )
    )


def remove_repeats(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove each document's `repeated_spans` and return `doc_id`, `n_words`, `n_removed` and the remaining `text`.

    All occurrences are removed, including the first. Remaining words are joined by single spaces, so null or blank
    text becomes empty. Texts may have any length. Rows are deduplicated by id, and other columns are ignored.
    """
    with_spans = select_document_texts(documents).join(
        _group_spans_by_document(repeated_spans(documents, window)), "doc_id", "left"
    )
    deduplicated = with_spans.mapInArrow(
        _remove_spans, "doc_id long, n_words long, n_removed long, text binary"
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def compact_paths(passages: DataFrame, window: int) -> DataFrame:
    """Split `passages` (doc_id, text) into the nonbranching paths of their graph: `doc_id`, `first`, `end`, `text`."""
    nodes = passages.select("doc_id", "text").mapInArrow(
        partial(_emit_node_visits, window),
        "doc_id long, place int, is_inner boolean, node long, turn long",
    )
    branch_flags = nodes.groupBy("node").agg(
        (F.min("turn") != F.max("turn")).alias("branches")
    )
    junctions = checkpoint_df(branch_flags.where("branches").select("node"))
    splits = checkpoint_df(
        nodes.where("is_inner")
        .join(hint_shuffle_hash(junctions), "node")
        .select("doc_id", "place")
    )
    splits = splits.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.col("place").cast("long"))).alias("cuts")
    )

    # A path runs from the first word of one junction to the last word of the next. A null `end` means end of text.
    split_points = F.coalesce("cuts", F.array().cast("array<long>"))
    ends = F.transform(split_points, lambda position: position + window - 1)
    spans = F.arrays_zip(
        F.array_prepend(split_points, F.lit(0).cast("long")).alias("first"),
        ends.alias("end"),
    )
    with_spans = passages.join(splits, "doc_id", "left").select(
        "doc_id", "text", spans.alias("spans")
    )
    return with_spans.mapInArrow(_extract_passages, _PASSAGE_SCHEMA)


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the word ranges in which every window shares its fingerprint with another window."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = Buckets.holding(texts.sparkSession, total_bytes // _BYTES_PER_WORD)
    edges = buckets.gather(
        texts.mapInArrow(
            partial(_partition_edges, window, buckets), PACKED_BLOCK_SCHEMA
        )
    )
    candidates = buckets.gather(
        edges.mapInArrow(
            partial(_emit_duplicate_candidates, buckets), PACKED_BLOCK_SCHEMA
        )
    )
    return checkpoint_df(
        candidates.mapInArrow(
            partial(_merge_candidate_ranges, window),
            "doc_id long, first long, end long",
        )
    )


def _find_repeated_ranges(occurrences: DataFrame, window: int) -> DataFrame:
    """Return the word ranges of each `passage` that are covered by repeated paths."""
    distinct_passages = occurrences.groupBy("passage").agg(
        F.count("*").alias("copies"), F.any_value("text").alias("text")
    )
    # Checkpoint before assigning ids so that a retried task generates the same ids.
    passages = checkpoint_df(
        checkpoint_df(distinct_passages).withColumn(
            "doc_id", F.monotonically_increasing_id()
        )
    )
    paths = checkpoint_df(
        compact_paths(passages, window).select(
            "doc_id", "first", "end", _text_digest().alias("path")
        )
    )
    paths = paths.join(passages.drop("text"), "doc_id")
    repeated_paths = (
        paths.groupBy("path").agg(F.sum("copies").alias("places")).where("places > 1")
    )
    verified = semi_join(paths, repeated_paths.select("path")).groupBy("passage")
    spans = verified.agg(
        merge_spans(F.collect_list(F.struct("first", "end"))).alias("spans")
    )
    return spans.select("passage", F.inline("spans"))


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    return hint_shuffle_hash(
        spans.groupBy("doc_id").agg(
            F.collect_list(F.struct("first", "end")).alias("spans")
        )
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _partition_edges(
    window: int, buckets: Buckets, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition edges into buckets, emitting each edge's fingerprint, document id and position.

    Within a slice, only one edge per fingerprint goes to its bucket. The rest are known candidates and can go anywhere.
    """
    for batch in slice_batches(batches, 8 << 20):
        words = Words.of(batch["text"])
        row_indices, positions = words.windows(window)
        hashes = window_hashes(words.hashes(), window)[
            words.bounds[row_indices] + positions
        ]
        keys = buckets.of(hashes) << 32 | (hashes & _FINGERPRINT).view(np.int64)
        order = np.argsort(keys)
        keys, doc_ids, positions = (
            keys[order],
            batch["doc_id"].to_numpy()[row_indices[order]],
            positions[order],
        )
        bucket_ids, is_candidate = keys >> 32, np.zeros(len(keys), np.int64)
        duplicate_indices = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        is_candidate[duplicate_indices] = is_candidate[duplicate_indices - 1] = 1
        bucket_ids[duplicate_indices] = buckets.of(
            combine_hashes(doc_ids[duplicate_indices], positions[duplicate_indices])
        )
        fingerprints = keys & 0xFFFFFFFF
        fingerprints[duplicate_indices] = -1
        order = np.argsort(fingerprints >= 0, kind="stable")
        yield buckets.parcels(
            bucket_ids[order],
            [
                column[order]
                for column in (fingerprints, is_candidate, doc_ids, positions)
            ],
        )


def _emit_duplicate_candidates(
    buckets: Buckets, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, chunks in unpack_buckets(batches):
        fingerprints, is_candidate, doc_ids, positions = concat_records(chunks)
        order = np.argsort(fingerprints)
        duplicate_indices = np.flatnonzero(np.diff(fingerprints[order]) == 0)
        is_candidate[order[duplicate_indices]] = is_candidate[
            order[duplicate_indices + 1]
        ] = 1
        candidate_indices = np.flatnonzero(is_candidate)
        candidate_indices = candidate_indices[np.argsort(doc_ids[candidate_indices])]
        doc_ids = doc_ids[candidate_indices]
        positions = positions[candidate_indices]
        yield buckets.parcels(
            buckets.of(combine_hashes(doc_ids, doc_ids)), [doc_ids, positions]
        )


def _merge_candidate_ranges(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, chunks in unpack_buckets(batches):
        doc_ids, positions = concat_records(chunks)
        order = np.lexsort((positions, doc_ids))
        doc_ids = doc_ids[order]
        positions = positions[order]
        run_offsets = find_run_offsets(doc_ids, positions - np.arange(len(positions)))
        run_first = run_offsets[:-1]
        run_last = run_offsets[1:] - 1
        yield pa.record_batch(
            {
                "doc_id": doc_ids[run_first],
                "first": positions[run_first],
                "end": positions[run_last] + window,
            }
        )


def _emit_node_visits(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per node occurrence. `turn` hashes the previous and next words, using zero at text boundaries."""
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        row_indices, positions = words.windows(window - 1)
        hashes = words.hashes()
        starts = words.bounds[row_indices] + positions
        has_prev = positions > 0
        has_next = starts + window - 1 < words.bounds[row_indices + 1]
        context_hashes = combine_hashes(
            hashes[starts - 1] * has_prev,
            hashes.take(starts + window - 1, mode="clip") * has_next,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "place": positions.astype(np.int32),
                "is_inner": has_prev & has_next,
                "node": window_hashes(hashes, window - 1)[starts].view(np.int64),
                "turn": context_hashes.view(np.int64),
            }
        )


def _flatten_spans(
    batch: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and the start and end word positions of each span in a batch."""
    row_indices = np.repeat(
        np.arange(len(batch)),
        pc.list_value_length(batch["spans"]).fill_null(0).to_numpy(),
    )
    starts, ends = pc.list_flatten(batch["spans"]).flatten()
    return (
        row_indices,
        starts.to_numpy(),
        pc.coalesce(ends, pa.array(words.counts[row_indices])).to_numpy(),
    )


def _extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 1 << 20):
        words = Words.of(batch["text"])
        row_indices, starts, ends = _flatten_spans(batch, words)
        passages = (
            words.stretches(words.bounds[row_indices] + starts, ends - starts)
            .joined()
            .cast(pa.binary())
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "first": starts,
                "end": ends,
                "text": passages,
            }
        )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        row_indices, starts, ends = _flatten_spans(batch, words)
        start_counts, end_counts = (
            np.bincount(
                words.bounds[row_indices] + positions, minlength=len(words.values) + 1
            )
            for positions in (starts, ends)
        )
        remaining_words = words.where(np.cumsum(start_counts - end_counts)[:-1] == 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - remaining_words.counts,
                "text": remaining_words.joined().cast(pa.binary()),
            }
        )
