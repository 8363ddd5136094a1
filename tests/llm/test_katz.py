"""Tests comparing the partitioned Katz backoff model with a reference implementation."""

from collections import Counter, defaultdict
from functools import cache
from math import log10

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_dirty_data,
    words_of,
)
from tests.support import values
from tillhouse.llm.katz import KatzModel, good_turing_discounts
from tillhouse.llm.ngrams import add_one_scores
from tillhouse.llm.parcels import Buckets

END_TOKEN = b" "
TRAINING_TEXTS = [
    *(generate_text(seed, 60, 900) for seed in range(80)),
    "over and " * 1500,
    *EDGE_CASE_TEXTS,
]
HELD_OUT_TEXTS = [
    *(generate_text(seed, 40, 2000) for seed in range(100, 120)),
    "never seen " * 500,
    "OVER and w1 over",
]


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [END_TOKEN] * (order - 1) + words_of(text, lower=True) + [END_TOKEN]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def build_reference_model(texts: list, order: int):
    """Fit an in-memory Katz backoff model and return a function that computes P(word | context)."""
    counts_by_context = defaultdict(Counter)
    discounts = {}
    for length in range(1, order + 1):
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, length)
        )
        n = Counter(counts.values())
        for r in range(1, 6):
            discount = n[r] and ((r + 1) * n[r + 1] / (r * n[r]) - 6 * n[6] / n[1]) / (
                1 - 6 * n[6] / n[1]
            )
            discounts[length, r] = discount if 0 < discount < 1 else 1
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    @cache
    def probability(context: tuple, word: bytes) -> float:
        observed = counts_by_context[context]
        if not observed:
            return probability(context[1:], word)
        discounted = {
            token: count * discounts.get((len(context) + 1, count), 1)
            for token, count in observed.items()
        }
        total = observed.total() + (discounted == observed)
        if word in observed:
            return discounted[word] / total
        backoff_mass = 1 - sum(discounted.values()) / total
        if not context:
            return backoff_mass
        return (
            backoff_mass
            * probability(context[1:], word)
            / (1 - sum(probability(context[1:], token) for token in observed))
        )

    return probability


@pytest.mark.parametrize(
    ("order", "buckets"), [(1, Buckets(2)), (3, Buckets(7, fan_out=4))]
)
def test_scores_match_reference_model(spark, tmp_path, order, buckets):
    KatzModel.fit(
        add_dirty_data(create_documents_df(spark, TRAINING_TEXTS)),
        tmp_path,
        order=order,
        lexicon_size=50,
        buckets=buckets,
    )
    model = KatzModel(spark, tmp_path)
    texts = TRAINING_TEXTS + HELD_OUT_TEXTS
    probability = build_reference_model(TRAINING_TEXTS, order)
    expected = [
        sum(
            log10(probability(ngram[:-1], ngram[-1]))
            for ngram in extract_ngrams(text, order)
        )
        for text in texts
    ]
    actual = values(model.score(add_dirty_data(create_documents_df(spark, texts))))
    assert actual == [
        (doc_id, pytest.approx(score, abs=1e-6))
        for doc_id, score in enumerate(expected)
    ]

    ngrams_df = spark.read.parquet(f"{tmp_path}/grams-{order}")
    assert ngrams_df.count() == len(
        {ngram for text in TRAINING_TEXTS for ngram in extract_ngrams(text, order)}
    )

    counts = Counter(
        ngram for text in TRAINING_TEXTS for ngram in extract_ngrams(text, 1)
    )
    denominator = counts.total() + len(counts) + 1
    expected_baseline = [
        sum(
            log10((counts[ngram] + 1) / denominator)
            for ngram in extract_ngrams(text, 1)
        )
        for text in texts
    ]
    actual_baseline = values(
        add_one_scores(
            create_documents_df(spark, texts), model.token_counts, model.lexicon
        ),
        "doc_id",
        "base_score",
    )
    assert [score for _, score in actual_baseline] == pytest.approx(
        expected_baseline, rel=1e-10
    )


@pytest.mark.parametrize(
    "context",
    [(END_TOKEN, END_TOKEN), (b"over", b"and"), (b"w1", b"w2"), (b"never", b"w1")],
)
def test_reference_probabilities_sum_to_one(context):
    probability = build_reference_model(TRAINING_TEXTS, 3)
    vocabulary = {
        word for text in TRAINING_TEXTS for (word,) in extract_ngrams(text, 1)
    } | {b"unknown"}
    assert sum(probability(context, word) for word in vocabulary) == pytest.approx(
        1, abs=1e-12
    )


def test_discounted_mass_equals_singleton_count():
    frequencies = [1000, 300, 150, 90, 60, 40]
    discounts = good_turing_discounts(frequencies)
    assert sum(
        (1 - discount) * r * frequencies[r - 1]
        for r, discount in enumerate(discounts, 1)
    ) == pytest.approx(1000)
    assert good_turing_discounts([0, 0, 0]) == [1, 1]
