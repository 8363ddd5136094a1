"""Encode words as integer token ids and extract n-grams from a task's texts as columns of ids."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    list_array,
    get_segment_positions,
    find_run_offsets,
)
from tillhouse.llm.frames import (
    select_most_frequent,
    checkpoint_df,
    select_document_texts,
)
from tillhouse.llm.words import Words, hash_values, slice_batches

# Both the id and the hash of the end-of-text token. Also used as padding before the first word.
BOUNDARY_TOKEN_ID = 0
_RARE_TOKEN_FLAG = 1 << 62


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return the `hash` and `count` of every ASCII-lowercased word and of the end-of-text token."""
    partial_counts = texts.select("text").mapInArrow(
        _count_batch_tokens, "hash long, count long"
    )
    return partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Lexicon:
    """The most frequent tokens, sorted by hash. They get small ids that pack well; other tokens use their hash."""

    hashes: np.ndarray
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, token_counts: DataFrame, size: int) -> "Lexicon":
        is_boundary = F.col("hash") == BOUNDARY_TOKEN_ID
        top_words = select_most_frequent(
            token_counts.where(~is_boundary), "count", size
        ).toArrow()
        top_words = top_words.sort_by([("count", "descending"), ("hash", "ascending")])
        boundary_count = (
            token_counts.where(is_boundary).agg(F.sum("count")).first()[0] or 0
        )
        hashes = np.append(BOUNDARY_TOKEN_ID, top_words["hash"])
        counts = np.append(boundary_count, top_words["count"])
        ids = np.argsort(hashes)
        return cls(hashes[ids], ids, counts)

    def ids_of(self, hashes: np.ndarray) -> np.ndarray:
        sort_indices = np.argsort(hashes)
        positions = np.empty(len(hashes), np.int64)
        positions[sort_indices] = (
            np.searchsorted(self.hashes, hashes[sort_indices], "right") - 1
        )
        return np.where(self.hashes[positions] == hashes, self.ids[positions], hashes)

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of `texts` and the token count per text."""
        words = Words.of(texts, lower=True)
        encoded = words.values.dictionary_encode()
        ids = self.ids_of(_hash_tokens(encoded.dictionary))[encoded.indices.to_numpy()]
        return np.insert(ids, words.bounds[1:], BOUNDARY_TOKEN_ID), words.counts + 1

    def grams(self, texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the n-gram ending at each token, as columns in word order, and the n-gram count per text."""
        ids, lengths = self.tokens(texts)
        positions = get_segment_positions(lengths)
        return [
            np.where(positions >= lag, np.roll(ids, lag), BOUNDARY_TOKEN_ID)
            for lag in reversed(range(order))
        ], lengths


def sort_key(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each row of token ids as a single integer that preserves lexicographic order."""
    key = np.zeros(len(columns[0]), np.int64)
    key_range = 1
    for column in columns:
        rare_indices = np.flatnonzero(column >= _RARE_TOKEN_FLAG)
        rare_ids, ranks = np.unique(column[rare_indices], return_inverse=True)
        digits = column.copy()
        digits[rare_indices] = 0
        rare_offset = int(digits.max(initial=0)) + 1
        digits[rare_indices], base = rare_offset + ranks, rare_offset + len(rare_ids)
        if key_range * base >= _RARE_TOKEN_FLAG:
            key, key_range = np.unique(key, return_inverse=True)[1], len(key)
        key = key * base + digits
        key_range = key_range * base
    return key


def sum_ngram_counts(
    ngrams: Sequence[np.ndarray], counts: np.ndarray
) -> list[np.ndarray]:
    """Return the columns of the sorted distinct `ngrams`, followed by a column of their summed `counts`."""
    key = sort_key(ngrams)
    sort_indices = np.argsort(key)
    run_starts = find_run_offsets(key[sort_indices])[:-1]
    return [
        *(column[sort_indices[run_starts]] for column in ngrams),
        np.add.reduceat(counts[sort_indices], run_starts),
    ]


def add_one_scores(
    documents: DataFrame, token_counts: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Compute each document's baseline log10 probability under a unigram model with add-one (Laplace) smoothing.

    The output columns are `doc_id`, `n_tokens`, `n_known`, `train_tokens` and `base_score`. Tokens outside the
    lexicon are looked up with a join.
    """
    total_tokens, vocab_size = token_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    schema = "doc_id long, n_tokens long, n_known long, logs double, rare array<long>"
    common_scores = checkpoint_df(
        select_document_texts(documents).mapInArrow(
            partial(_score_common_tokens, lexicon), schema
        )
    )
    rare_scores = (
        common_scores.select("doc_id", F.explode("rare").alias("hash"))
        .join(token_counts, "hash")
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.round(F.log10(F.col("count") + 1) * 2**36).cast("long")).alias(
                "rare_logs"
            ),
        )
    )
    log_count_sum = F.col("logs") + F.coalesce("rare_logs", F.lit(0)) / 2**36
    return common_scores.join(rare_scores, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        (
            log_count_sum
            - F.col("n_tokens") * float(np.log10(total_tokens + vocab_size + 1))
        ).alias("base_score"),
    )


def _hash_tokens(words: pa.Array) -> np.ndarray:
    return (hash_values(words) >> np.uint64(2)).view(np.int64) | _RARE_TOKEN_FLAG


def _count_batch_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 8 << 20):
        words, counts = pc.value_counts(
            Words.of(batch["text"], lower=True).values
        ).flatten()
        yield pa.record_batch(
            {
                "hash": np.append(_hash_tokens(words), BOUNDARY_TOKEN_ID),
                "count": np.append(counts, len(batch)),
            }
        )


def _score_common_tokens(
    lexicon: Lexicon, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    log_counts_by_id = np.append(np.log10(lexicon.counts + 1), 0)
    for batch in slice_batches(batches):
        ids, lengths = lexicon.tokens(batch["text"])
        offsets = lengths_to_offsets(lengths)
        is_rare = ids >= _RARE_TOKEN_FLAG
        log_counts = log_counts_by_id.take(ids, mode="clip")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "n_known": np.add.reduceat(
                    log_counts > 0, offsets[:-1], dtype=np.int64
                ),
                "logs": np.add.reduceat(log_counts, offsets[:-1]),
                "rare": list_array(ids[is_rare], lengths_to_offsets(is_rare)[offsets]),
            }
        )
