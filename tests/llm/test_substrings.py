"""Tests comparing substring deduplication with a brute-force count of every window."""

from collections import Counter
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
from tests.support import values
from tillhouse.llm import substrings


def brute_force_repeats(texts: list, window: int) -> list[tuple]:
    words_by_doc = list(map(words_of, texts))
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    rows = []
    for doc_id, words in enumerate(words_by_doc):
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams_by_doc[doc_id])
            if counts[ngram] > 1
            for offset in range(window)
        }
        remaining_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        rows.append(
            (doc_id, len(words), len(removed_positions), remaining_text.decode())
        )
    return rows


def test_matches_brute_force_on_duplicates_shared_passages_and_cycles(spark):
    passage = generate_text(0, 60)
    article = generate_text(1, 400)
    texts = [
        *(
            f"{generate_text(seed, seed)}\n{passage}\t{generate_text(-seed, 20)}"
            for seed in range(2, 60)
        ),
        *(apply_random_edits(article, seed, 4) for seed in range(10)),
        *[generate_text(70, 35), generate_text(71, 34)] * 2,
        generate_text(70, 35).upper(),
        f"{generate_text(72, 40)} {generate_text(73, 30_000)} {generate_text(72, 40)}",
        "again " * 35,
        "and so on " * 5000,
        *EDGE_CASE_TEXTS,
    ]
    assert values(
        substrings.remove_repeats(add_dirty_data(create_documents_df(spark, texts)))
    ) == brute_force_repeats(texts, 35)


@pytest.mark.parametrize(
    ("window", "letters", "fingerprint"), [(2, 60, 0xFFFFFFFF), (7, 3, 0xFF)]
)
def test_result_is_exact_on_highly_branched_graph_despite_fingerprint_collisions(
    spark, monkeypatch, window, letters, fingerprint
):
    monkeypatch.setattr(substrings, "_FINGERPRINT", fingerprint)
    rng = Random(window)
    texts = [
        " ".join(str(rng.randrange(letters)) for _ in range(rng.randrange(50)))
        for _ in range(60)
    ]
    assert values(
        substrings.remove_repeats(create_documents_df(spark, texts), window)
    ) == brute_force_repeats(texts, window)


def test_compacted_paths_end_at_branch_nodes(spark):
    paths_df = substrings.compact_paths(
        create_documents_df(spark, ["a b c d e f g", "x c d e f"]), window=3
    )
    assert values(paths_df, "doc_id", "first", "text") == [
        (0, 0, b"a b c d"),
        (0, 2, b"c d e f"),
        (0, 4, b"e f g"),
        (1, 0, b"x c d"),
        (1, 1, b"c d e f"),
    ]
