"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

N-grams are extracted from each lowercased, space-padded word. Each yields two features: presence, so that a single
insult counts regardless of text length, and density, for words that become offensive through repetition.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    index_in,
    list_array,
    get_segment_positions,
    find_run_offsets,
)
from tillhouse.llm.frames import (
    select_most_frequent,
    checkpoint_df,
    select_document_texts,
)
from tillhouse.llm.words import NOT_ALPHANUMERIC, Words, flatten_binary, slice_batches
from tillhouse.sources.scratch import scratch_scope

NGRAM_LENGTHS = (4, 6, 8)
# Symbols commonly substituted for letters are not treated as word separators.
_SEPARATORS = NOT_ALPHANUMERIC.translate(None, b"*@$")
_SLICE_BYTES = 2 << 20
_MAX_CANDIDATE_NGRAMS = 1 << 18
# Each training task shuffles a full gradient per iteration, regardless of how few examples it has.
_EXAMPLES_PER_TASK = 25_000


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model holding the selected n-gram hashes, their log-count ratios, and two weights per n-gram."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def probability(self, text: Column | str) -> Column:
        """Return the toxicity probability of each full text. Null or empty texts are scored by the intercept alone."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            margins = [
                self._margins(batch["text"])
                for batch in slice_batches(
                    [pa.record_batch({"text": texts})], _SLICE_BYTES
                )
            ]
            return pa.array(0.5 + 0.5 * np.tanh(np.concatenate([[], *margins]) / 2))

        return toxicity(_to_valid_utf8(text))

    def to_json(self) -> str:
        return json.dumps(
            {name: np.asarray(value).tolist() for name, value in vars(self).items()}
        )

    @classmethod
    def from_json(cls, model_json: str) -> "ToxicityModel":
        params = json.loads(model_json)
        grams = np.array(params["grams"], np.int64)
        return cls(
            grams,
            np.array(params["ratios"]),
            np.array(params["weights"]),
            params["intercept"],
        )

    def _margins(self, texts: pa.Array) -> np.ndarray:
        text_indices, feature_indices, values = _extract_features(
            texts, self.grams, self.ratios
        )
        return (
            np.bincount(
                text_indices, values * self.weights[feature_indices], len(texts)
            )
            + self.intercept
        )


@scratch_scope()
def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 1_000_000,
    max_grams: int = 1 << 14,
    penalty: float = 2.0,
) -> "ToxicityModel":
    """Train a model on the full text of the documents labeled 0 or 1 in `labels` (doc_id, toxic).

    Labels are deterministically sampled down to at most `max_examples` rows so that they can be broadcast.
    `penalty` is the L2 regularization strength relative to the summed loss. Null labels are ignored, and a document
    is toxic if any of its labels is. If no n-gram is discriminative (e.g. a class is missing), the model predicts
    the smoothed fraction of toxic examples for every text, which is 1/3 when there are no examples.
    """
    labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    labels = labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    sampled_labels_df = checkpoint_df(
        labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples_df = checkpoint_df(
        select_document_texts(documents)
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .select("toxic", _to_valid_utf8("text"))
    )
    grams, ratios = _select_discriminative_ngrams(examples_df, max_grams)
    if not len(grams):
        num_toxic, num_clean = examples_df.agg(
            F.count_if("toxic"), F.count_if(~F.col("toxic"))
        ).first()
        return ToxicityModel(
            grams, ratios, np.empty(0), float(np.log((num_toxic + 1) / (num_clean + 2)))
        )
    schema = StructType().add("label", "double").add("features", VectorUDT())
    features_df = checkpoint_df(
        examples_df.mapInArrow(
            partial(_build_feature_vectors, grams, ratios, to_arrow_type(VectorUDT())),
            schema,
        )
    )
    num_examples = features_df.count()
    # Standardization would undo the log-count ratio scaling.
    estimator = LogisticRegression(
        regParam=penalty / num_examples, standardization=False, maxIter=100
    )
    model = estimator.fit(features_df.coalesce(-(-num_examples // _EXAMPLES_PER_TASK)))
    return ToxicityModel(grams, ratios, model.coefficients.toArray(), model.intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the toxicity `score` column. All rows are kept, including duplicates and rows with a null id."""
    return documents.withColumn("score", model.probability("text"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns. Does not shuffle."""
    return documents.where(model.probability("text") < threshold)


def _to_valid_utf8(text: Column | str) -> Column:
    return F.make_valid_utf8(text).alias("text")


def _select_discriminative_ngrams(
    examples_df: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative of the n-grams most frequent in toxic texts, with their log-count ratios."""
    toxic_counts_df = (
        examples_df.where("toxic")
        .mapInArrow(_count_all_ngrams, "gram long, texts long")
        .groupBy("gram")
    )
    toxic_counts_df = toxic_counts_df.agg(F.sum("texts").alias("texts")).where(
        "texts > 1"
    )
    candidates = (
        select_most_frequent(
            checkpoint_df(toxic_counts_df), "texts", _MAX_CANDIDATE_NGRAMS
        )
        .toArrow()
        .sort_by("gram")
    )
    grams = candidates["gram"].to_numpy()
    toxic_doc_freqs = candidates["texts"].to_numpy()
    clean_counts = examples_df.where("NOT toxic").mapInArrow(
        partial(_count_known_ngrams, grams), "gram long, texts long"
    )
    clean_counts = (
        clean_counts.groupBy("gram").agg(F.sum("texts").alias("texts")).toArrow()
    )
    clean_doc_freqs = np.bincount(
        clean_counts["gram"].to_numpy(), clean_counts["texts"].to_numpy(), len(grams)
    )
    bytes_by_label = dict(
        examples_df.groupBy("toxic").agg(F.sum(F.octet_length("text"))).collect()
    )
    if not (bytes_by_label.get(True) and bytes_by_label.get(False)):
        return grams[:0], np.empty(0)

    # Smooth with two pseudocounts, split between the classes in proportion to their text size.
    toxic_fraction = bytes_by_label[True] / (
        bytes_by_label[True] + bytes_by_label[False]
    )
    ratios = np.log(toxic_doc_freqs / toxic_fraction + 2) - np.log(
        clean_doc_freqs / (1 - toxic_fraction) + 2
    )
    g_statistics = 2 * sum(
        doc_freqs
        * np.log(
            np.maximum(doc_freqs, 1)
            / (expected_fraction * (toxic_doc_freqs + clean_doc_freqs))
        )
        for doc_freqs, expected_fraction in (
            (toxic_doc_freqs, toxic_fraction),
            (clean_doc_freqs, 1 - toxic_fraction),
        )
    )
    # The G-test threshold must grow with the sample size, or every slightly biased frequent n-gram becomes a feature.
    is_significant = g_statistics >= 2 * np.log(examples_df.count())
    top_indices = np.argsort(-g_statistics, kind="stable")[
        : min(limit, np.count_nonzero(is_significant))
    ]
    return grams[top_indices], ratios[top_indices]


def _hash_char_ngrams(words: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each character n-gram, ordered by word index."""
    space, separator = (pa.scalar(text, pa.large_string()) for text in (" ", ""))
    padded = pc.binary_join_element_wise(
        space, pc.utf8_lower(words.cast(pa.large_string())), space, separator
    )
    code_points = np.frombuffer(
        flatten_binary(padded)[0].decode().encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    char_to_word = np.repeat(np.arange(len(words)), pc.utf8_length(padded).to_numpy())
    hashes, word_indices, grams = code_points, [], []
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = combine_hashes(hashes[:-1], code_points[length - 1 :])
        if length in NGRAM_LENGTHS:
            starts = np.flatnonzero(
                char_to_word[: len(hashes)] == char_to_word[length - 1 :]
            )
            word_indices.append(char_to_word[starts])
            grams.append(hashes[starts])
    word_indices = np.concatenate(word_indices)
    order = np.argsort(word_indices, kind="stable")
    return word_indices[order], np.concatenate(grams).view(np.int64)[order]


@dataclass(frozen=True)
class _GramCounts:
    """Sparse counts (`times`) per (`text`, `gram`) pair. `gram` indexes `grams`; `words` is each text's word count."""

    grams: np.ndarray
    text: np.ndarray
    gram: np.ndarray
    times: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, grams: np.ndarray | None = None) -> "_GramCounts":
        """Count the n-grams in `grams`, or all n-grams if None. N-grams are computed once per distinct word."""
        words = Words.of(texts, lower=True, separators=_SEPARATORS)
        encoded = words.values.dictionary_encode()
        gram_to_word, hashes = _hash_char_ngrams(encoded.dictionary)
        grams = pc.unique(hashes).to_numpy() if grams is None else grams
        gram_indices = index_in(hashes, grams)
        grams_per_word = np.bincount(
            gram_to_word[gram_indices >= 0], minlength=len(encoded.dictionary)
        )
        word_indices = encoded.indices.to_numpy()
        match_counts = grams_per_word[word_indices]
        gram_indices = gram_indices[gram_indices >= 0][
            np.repeat(lengths_to_offsets(grams_per_word)[word_indices], match_counts)
            + get_segment_positions(match_counts)
        ]
        pair_keys = np.sort(
            np.repeat(
                np.arange(len(texts)) << 32,
                np.diff(lengths_to_offsets(match_counts)[words.bounds]),
            )
            | gram_indices
        )
        offsets = find_run_offsets(pair_keys)
        return cls(
            grams,
            pair_keys[offsets[:-1]] >> 32,
            pair_keys[offsets[:-1]] & 0xFFFFFFFF,
            np.diff(offsets),
            words.counts,
        )


def _count_all_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        counts = _GramCounts.of(batch["text"])
        yield pa.record_batch({"gram": counts.grams, "texts": np.bincount(counts.gram)})


def _count_known_ngrams(
    grams: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(len(grams), np.int64)
    for batch in slice_batches(batches, _SLICE_BYTES):
        doc_freqs += np.bincount(
            _GramCounts.of(batch["text"], grams).gram, minlength=len(grams)
        )
    yield pa.record_batch(
        {"gram": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
    )


def _extract_features(
    texts: pa.Array, grams: np.ndarray, ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, feature index and value of each nonzero feature. Density is sqrt(count per 100 words)."""
    counts = _GramCounts.of(texts, grams)
    density = np.sqrt(100 * counts.times / (counts.words[counts.text] + 20))
    values = ratios[counts.gram, None] * np.column_stack(
        [np.ones_like(density), density]
    )
    return (
        np.repeat(counts.text, 2),
        (2 * counts.gram[:, None] + [0, 1]).ravel(),
        values.ravel(),
    )


def _build_feature_vectors(
    grams: np.ndarray,
    ratios: np.ndarray,
    vector_type: pa.StructType,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        text_indices, feature_indices, values = _extract_features(
            batch["text"], grams, ratios
        )
        offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1))
        is_dense = np.zeros(len(batch), np.int8)
        size = np.full(len(batch), 2 * len(grams), np.int32)
        fields = [
            is_dense,
            size,
            list_array(feature_indices.astype(np.int32), offsets),
            list_array(values, offsets),
        ]
        vectors = pa.StructArray.from_arrays(fields, vector_type.names)
        yield pa.record_batch(
            {"label": batch["toxic"].cast(pa.float64()), "features": vectors}
        )
