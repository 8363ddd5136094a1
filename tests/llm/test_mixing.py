"""Tests that source mixing meets its word-count targets exactly when document lengths allow."""

from collections import Counter
from fractions import Fraction
from itertools import product
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import DOCUMENT_SCHEMA, add_dirty_data
from tests.support import create_df, values
from tillhouse.llm import mixing
from tillhouse.llm.mixing import (
    cyclic_weights,
    fit_budget,
    mix_sources,
    plan_mix,
    allocate_budget,
)


def test_budget_above_cap_is_redistributed():
    assert allocate_budget(Fraction(100), [1, 2, 3, 0, 4], [90, 25, 6, 50, 0]) == [
        69,
        25,
        6,
        0,
        0,
    ]
    assert allocate_budget(Fraction(100), [1, 1], [10, 20]) == [10, 20]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 200), st.integers(1, 5), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_selection_is_optimal_for_small_budget(counts_by_length, fraction):
    lengths, counts = map(np.array, zip(*sorted(counts_by_length.items()), strict=True))
    budget = int(fraction * (lengths @ counts))
    selected_counts = fit_budget(lengths, counts, budget)
    assert (selected_counts >= 0).all() and (selected_counts <= counts).all()
    possible_totals = (
        np.array(list(product(*(range(count + 1) for count in counts)))) @ lengths
    )
    assert (
        abs(lengths @ selected_counts - budget)
        == np.abs(possible_totals - budget).min()
    )


def test_large_budget_is_met_exactly_without_length_bias():
    lengths = np.arange(1, 3001)
    counts = np.full(3000, 10**7)
    budget = int(lengths @ counts) // 3 + 1
    selected_counts = fit_budget(lengths, counts, budget)
    assert lengths @ selected_counts == budget
    assert np.allclose(selected_counts / counts, 1 / 3, atol=0.01)


def test_mix_meets_source_targets_and_is_deterministic(spark):
    rng = Random(0)
    rows = (
        [("Z", "hot words here")] * 1500
        + [("a", "few")] * 7
        + [("a", None), ("é", " \n")]
    )
    rows += [(None, "word\t" * rng.randint(1, 90)) for _ in range(150)] + [
        (None, "long " * 9000)
    ]
    corpus_df = add_dirty_data(
        create_df(
            spark,
            DOCUMENT_SCHEMA,
            [(doc_id, text, source) for doc_id, (source, text) in enumerate(rows)],
        )
    )
    weights = cyclic_weights(corpus_df)
    assert weights == {"Z": 1, "a": 2, "é": 3, None: 1}

    plan = values(plan_mix(corpus_df, weights))
    uncapped_target = (sum(num_words for _, _, num_words, *_ in plan) - 21) / 2
    assert {source: target for _, source, _, _, target, _ in plan} == {
        "Z": uncapped_target,
        "a": 21,
        "é": 0,
        None: uncapped_target,
    }
    word_counts = Counter()
    for _, source, num_words, _, _, copies in plan:
        word_counts[source] += num_words * copies
    assert (word_counts["a"], word_counts[None]) == (
        21,
        round(uncapped_target),
    ) and abs(word_counts["Z"] - uncapped_target) <= 1.5
    assert {copies for _, source, *_, copies in plan if source == "Z"} == {2, 3}

    mixed_df = mix_sources(corpus_df.repartition(5), weights)
    assert mixed_df.columns == corpus_df.columns
    assert values(mixed_df, "doc_id", "copies") == [
        (row[0], "mine") for row in plan for _ in range(row[-1])
    ]


def test_seed_breaks_length_ties_and_unlisted_sources_are_excluded(spark):
    corpus_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, "two words", "web" if doc_id else "other") for doc_id in range(41)],
    )
    first, second = (
        values(mix_sources(corpus_df, {"web": 1}, share=0.5, seed=seed), "doc_id")
        for seed in (1, 2)
    )
    assert (
        len(first) == len(second) == 20
        and first != second
        and (0,) not in first + second
    )


def test_shuffles_only_above_broadcast_limit_with_same_result(
    spark, monkeypatch, capsys
):
    rows = [
        (doc_id, "word " * (doc_id % 9), "web" if doc_id % 4 else None)
        for doc_id in range(300)
    ]
    corpus_df = create_df(spark, DOCUMENT_SCHEMA, rows)
    results = []
    has_shuffle = []
    for limit in (mixing.MAX_BROADCAST_CUTOFFS, 0):
        monkeypatch.setattr(mixing, "MAX_BROADCAST_CUTOFFS", limit)
        mixed_df = mix_sources(corpus_df, {"web": 2, None: 1})
        mixed_df.explain()
        has_shuffle.append("hashpartitioning" in capsys.readouterr().out)
        results.append(values(mixed_df))
    assert has_shuffle == [False, True] and results[0] == results[1]
    assert sum(len(text.split()) for _, text, _ in results[0]) == sum(
        doc_id % 9 for doc_id in range(300)
    )
