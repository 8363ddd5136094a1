"""Benchmark contamination detection in training text using an Aho-Corasick automaton.

Documents and benchmark items are normalised the same way: A to Z are lowercased, and words are runs of letters,
digits and non-ASCII characters. The automaton holds every word window (n-gram) of the items, so each document is
scanned once regardless of the number of windows.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    list_array,
    get_segment_positions,
    find_run_offsets,
    sorted_distinct,
)
from tillhouse.llm.frames import (
    merge_spans,
    deduplicate_by_id,
    checkpoint_df,
    select_document_texts,
)
from tillhouse.llm.words import NOT_ALPHANUMERIC, Words, slice_batches, window_hashes
from tillhouse.operators.relational import union_all

PARTITIONS_PER_PREFILTER = 128
_SPAN_FIELDS = ("first", "end", "first_char", "end_char")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"
_MATCH_SCHEMA = (
    f"doc_id long, n_words long, item_ids array<string>, spans {_SPANS_TYPE}"
)
_WORD_PATTERN = re.compile(f"[^{re.escape(NOT_ALPHANUMERIC.decode())}]+")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    min_percent: int = 5,
    automaton_bytes: int = 1 << 18,
) -> DataFrame:
    """Find the benchmark passages that occur in each document.

    A window is `window` consecutive words in one of an item's `fields`, such as its question or its answer; a
    shorter field forms a single window. The output columns are `doc_id`, `n_words`, `n_hit` (words covered by a
    matched window), `item_ids` (sorted as strings), `spans` (runs of matched words, as half-open word and character
    ranges in the original text) and `contaminated` (`n_hit` is nonzero and at least `min_percent` percent of
    `n_words`).

    If the fields total at most `automaton_bytes`, a single automaton is broadcast; it uses up to 700 times that
    much memory. A larger benchmark is split into partitions of that size. One pass over the corpus prefilters for
    up to `PARTITIONS_PER_PREFILTER` partitions, finding the documents that share a window hash with each. Each
    partition's automaton then scans only those candidates.

    Null and empty texts have no words, in both inputs. Items that share an id count as one item, and an item with a
    null id matches words but is omitted from `item_ids`. Documents are deduplicated with `deduplicate_by_id`; other
    columns are ignored.
    """
    texts_df = select_document_texts(documents)
    passages = F.explode(F.array(*(F.col(field).cast("string") for field in fields)))
    items = benchmark.select(F.col("item_id").cast("string"), passages.alias("text"))
    num_partitions = -(
        -(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // automaton_bytes
    )
    if num_partitions == 1:
        automaton = texts_df.sparkSession.sparkContext.broadcast(
            _build_automaton(items.toArrow(), window)
        )
        matches_df = texts_df.mapInArrow(
            lambda batches: _scan_documents(automaton.value, batches), _MATCH_SCHEMA
        )
    else:
        matches_df = _prefilter_and_scan(texts_df, items, window, num_partitions)
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["first"],
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    return matches_df.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents that `find_contamination` flags as contaminated, preserving all input columns."""
    matches_df = find_contamination(documents, benchmark, **options)
    contaminated_df = checkpoint_df(matches_df.where("contaminated").select("doc_id"))
    documents = deduplicate_by_id(documents)
    return documents.join(
        contaminated_df, documents["doc_id"] == contaminated_df["doc_id"], "left_anti"
    )


def _build_automaton(items: pa.Table, window: int) -> ahocorasick.Automaton:
    """Build an automaton that maps each window to its word count and item ids.

    Patterns are padded with spaces so that only whole words match.
    """
    item_ids_by_pattern = defaultdict(set)
    for batch in slice_batches(items.to_batches()):
        for item_id, text in zip(
            batch["item_id"].to_pylist(),
            _normalize_texts(_split_words(batch)),
            strict=True,
        ):
            words = text.split(" ")[1:-1]
            for start in range(0, max(len(words) - window, 0) + 1 if words[0] else 0):
                item_ids_by_pattern[" ".join(words[start : start + window])].add(
                    item_id
                )
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in item_ids_by_pattern.items():
        automaton.add_word(
            f" {pattern} ", (pattern.count(" ") + 1, tuple(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton


def _split_words(batch: pa.RecordBatch) -> Words:
    return Words.of(batch["text"], lower=True, separators=NOT_ALPHANUMERIC)


def _normalize_texts(words: Words) -> Iterator[str]:
    """Yield each text's words joined and padded with single spaces, decoded as one character per byte."""
    return (f" {text.decode('latin-1')} " for text in words.joined().to_pylist())


def _scan_documents(
    automaton: ahocorasick.Automaton, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    span_type = pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS])
    for batch in slice_batches(batches):
        words = _split_words(batch)
        item_ids, word_spans = zip(
            *(_matches(automaton, text) for text in _normalize_texts(words)),
            strict=True,
        )
        spans = [
            hits and _add_char_offsets(hits, text)
            for hits, text in zip(word_spans, batch["text"], strict=True)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "item_ids": pa.array(item_ids, pa.list_(pa.string())),
                "spans": pa.array(spans, pa.list_(span_type)),
            }
        )


def _matches(
    automaton: ahocorasick.Automaton, text: str
) -> tuple[list[str], list[tuple[int, int]]]:
    """Return the ids of the items matched in a normalised text and the merged word spans they cover."""
    item_ids, word_spans = set(), []
    end_word, prev_char = 0, 0
    for last_char, (length, matched_ids) in (
        automaton.iter(text) if len(automaton) else ()
    ):
        end_word += text.count(" ", prev_char, last_char)
        prev_char = last_char
        start_word = end_word - length
        while word_spans and word_spans[-1][1] >= start_word:
            start_word = min(start_word, word_spans.pop()[0])
        word_spans.append((start_word, end_word))
        item_ids.update(matched_ids)
    return sorted(item_ids), word_spans


def _add_char_offsets(
    word_spans: list[tuple[int, int]], raw_text: pa.StringScalar
) -> list[tuple[int, int, int, int]]:
    char_spans = [
        word.span()
        for word in _WORD_PATTERN.finditer(
            str(raw_text.as_buffer(), "utf-8", "replace")
        )
    ]
    return [
        (start, end, char_spans[start][0], char_spans[end - 1][1])
        for start, end in word_spans
    ]


def _prefilter_and_scan(
    texts_df: DataFrame, items: DataFrame, window: int, num_partitions: int
) -> DataFrame:
    """Scan each candidate document against the benchmark partitions it may match.

    A partition with many candidates is split across several tasks.
    """
    sc = texts_df.sparkSession.sparkContext
    match_dfs = []
    for first_partition in range(0, num_partitions, PARTITIONS_PER_PREFILTER):
        item_chunk = items.withColumn(
            "part",
            F.pmod(F.xxhash64("item_id", "text"), num_partitions) - first_partition,
        )
        item_chunk = (
            item_chunk.where(F.col("part").between(0, PARTITIONS_PER_PREFILTER - 1))
            .distinct()
            .toArrow()
        )
        prefilter_bc = sc.broadcast(_Screen.of(item_chunk, window))
        items_bc = sc.broadcast(item_chunk)
        schema = "doc_id long, n_words long, text string, parts array<long>"
        prefiltered_df = checkpoint_df(
            texts_df.mapInArrow(partial(_prefilter_documents, prefilter_bc), schema)
        )
        candidates_df = prefiltered_df.select(
            "doc_id", "text", F.explode("parts").alias("part")
        )
        candidates_df = candidates_df.hint("rebalance", "part").sortWithinPartitions(
            "part"
        )
        match_dfs.append(
            checkpoint_df(
                candidates_df.mapInArrow(
                    partial(_scan_by_partition, items_bc, window), _MATCH_SCHEMA
                )
            )
        )
        prefilter_bc.destroy()
        items_bc.destroy()
    return (
        union_all([*match_dfs, prefiltered_df.select("doc_id", "n_words")])
        .groupBy("doc_id", "n_words")
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
                "item_ids"
            ),
            merge_spans(
                F.flatten(F.collect_list("spans")), ends=("end", "end_char")
            ).alias("spans"),
        )
    )


@dataclass(frozen=True)
class _Screen:
    """Hash-based prefilter that finds the benchmark partitions a document may match.

    `keys` is sorted, and each key is a window hash plus the index of a partition containing that window. `widths`
    lists the window sizes. `marks` is a small bitmap of the hashes that lets most of a document's windows skip the
    binary search in `keys`.
    """

    widths: list[int]
    keys: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Screen":
        widths, keys = set(), [np.empty(0, np.int64)]
        for batch in slice_batches(items.to_batches()):
            words = _split_words(batch)
            item_widths = np.minimum(words.counts, window)
            for width, item_idx, hashes in _hash_windows_by_width(
                words, set(item_widths.tolist()) - {0}
            ):
                widths.add(width)
                keys.append(
                    (hashes + batch["part"].to_numpy()[item_idx])[
                        item_widths[item_idx] == width
                    ]
                )
        keys = sorted_distinct(np.concatenate(keys))
        bitmap = np.zeros(8 * len(keys) + 1, bool)
        bitmap[(keys - keys % PARTITIONS_PER_PREFILTER) % len(bitmap)] = True
        return cls(sorted(widths), keys, bitmap)

    def parts_in(self, words: Words) -> pa.ListArray:
        """Return the benchmark partitions that share at least one window hash with each text."""
        pairs = [np.empty(0, np.int64)]
        for _, text_idx, hashes in _hash_windows_by_width(words, self.widths):
            in_bitmap = self.marks[hashes % len(self.marks)]
            start, end = (
                np.searchsorted(self.keys, hashes[in_bitmap] + partition)
                for partition in (0, PARTITIONS_PER_PREFILTER)
            )
            keys = self.keys[
                np.repeat(start, end - start) + get_segment_positions(end - start)
            ]
            pairs.append(
                np.repeat(text_idx[in_bitmap], end - start) * PARTITIONS_PER_PREFILTER
                + keys % PARTITIONS_PER_PREFILTER
            )
        text_idx, partition = np.divmod(
            sorted_distinct(np.concatenate(pairs)), PARTITIONS_PER_PREFILTER
        )
        return list_array(
            partition, np.searchsorted(text_idx, np.arange(len(words.bounds)))
        )


def _hash_windows_by_width(
    words: Words, widths: Iterable[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each of `widths` with the text index and hash of every window of that width.

    The low bits of each hash are cleared to leave room for a partition index.
    """
    word_hashes = words.hashes()
    for width in widths:
        text_idx, positions = words.windows(width)
        hashes = (
            window_hashes(word_hashes, width)[words.bounds[text_idx] + positions]
            >> np.uint64(2)
        ).view(np.int64)
        yield width, text_idx, hashes // PARTITIONS_PER_PREFILTER * PARTITIONS_PER_PREFILTER


def _prefilter_documents(
    screen: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tag each document with its candidate benchmark partitions (`parts`), setting its text to null if it has none."""
    for batch in slice_batches(batches, 1 << 20):
        words = _split_words(batch)
        partitions = screen.value.parts_in(words)
        text = batch["text"].take(
            pa.array(
                np.arange(len(batch)), mask=partitions.value_lengths().to_numpy() == 0
            )
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "text": text,
                "parts": partitions,
            }
        )


def _scan_by_partition(
    items: Broadcast, window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(find_run_offsets(batch["part"].to_numpy()))
    )
    for partition, candidates in groupby(runs, lambda run: run["part"][0].as_py()):
        yield from _scan_documents(
            _build_automaton(
                items.value.filter(pc.equal(items.value["part"], partition)), window
            ),
            candidates,
        )
