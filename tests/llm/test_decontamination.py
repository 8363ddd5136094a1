"""Tests for matching benchmark passages by word and mapping them to offsets in the original text."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_dirty_data,
)
from tests.support import create_df, values
from tillhouse.llm.decontamination import drop_contaminated, find_contamination
from tillhouse.llm.frames import read_table

# Synthetic questions and answers.
BENCHMARK_ITEMS = [
    (9, "Which river flows through the old town?", "The Élan"),
    (10, "through the old town, or around it", None),
    (10, "through the old town, or around it", "?!"),
    (None, "nameless", ""),
]


@pytest.mark.parametrize("automaton_bytes", [1000, 50])
def test_overlapping_windows_are_merged_and_mapped_to_original_offsets(
    spark, automaton_bytes
):
    texts = [
        "🙂 So... river FLOWS\nthrough -- the old town; or not. (the Élan!)",
        "breakthrough the old town and the élan, the Élans",
        "Nameless nameless",
    ]
    benchmark_df = create_df(
        spark, "item_id long, question string, answer string", BENCHMARK_ITEMS
    )
    options = {
        "fields": ["question", "answer"],
        "window": 4,
        "automaton_bytes": automaton_bytes,
    }
    result_df = find_contamination(
        add_dirty_data(create_documents_df(spark, [*texts, *EDGE_CASE_TEXTS])),
        benchmark_df,
        **options,
    )
    rows = sorted(result_df.collect())
    hits = [(row.n_words, row.n_hit, row.item_ids) for row in rows[:3]]
    assert hits == [(12, 9, ["10", "9"]), (9, 0, []), (2, 2, [])]
    matched_passages = [
        texts[0][span.first_char : span.end_char] for span in rows[0].spans
    ]
    assert matched_passages == ["river FLOWS\nthrough -- the old town; or", "the Élan"]
    assert [(row.n_words, row.contaminated) for row in rows[3:]] == [
        (n, False) for n in (0, 0, 0, 1, 1, 3, 3, 1)
    ]


@pytest.mark.parametrize("automaton_bytes", [400, 3])
def test_large_benchmark_prefilter_finds_windows_at_every_offset(
    spark, automaton_bytes
):
    items = [
        [f"item{item_id}word{position}" for position in range(length)]
        for item_id, length in enumerate((40, 13, 9, 3))
    ]
    excerpts = [
        (words, words[start : start + length])
        for words in items
        for start in range(len(words))
        for length in (12, 13)
    ]
    corpus_df = create_documents_df(
        spark, [f"before {' '.join(excerpt)} after" for _, excerpt in excerpts]
    )
    benchmark_df = create_df(
        spark, "item_id long, text string", list(enumerate(map(" ".join, items)))
    )
    result_df = find_contamination(
        corpus_df, benchmark_df, automaton_bytes=automaton_bytes
    )
    expected = [
        len(excerpt) if len(excerpt) == min(len(words), 13) else 0
        for words, excerpt in excerpts
    ]
    assert values(result_df, "doc_id", "n_hit") == list(enumerate(expected))


def test_partitioned_benchmark_matches_single_automaton(spark, sample_dir):
    corpus_df, benchmark_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    expected = sorted(find_contamination(corpus_df, benchmark_df).collect())
    assert any(row.contaminated for row in expected)
    assert (
        sorted(
            find_contamination(corpus_df, benchmark_df, automaton_bytes=500).collect()
        )
        == expected
    )


def test_invalid_utf8_byte_counts_as_one_character(spark):
    # Synthetic text with an invalid UTF-8 byte.
    corpus_df = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.lit(b"\xff old town").cast("string").alias("text"),
    )
    result_df = find_contamination(
        corpus_df, create_df(spark, "item_id long, text string", [(1, "Old town")])
    )
    assert values(result_df.select(F.inline("spans"))) == [(1, 3, 2, 10)]


def test_drops_documents_at_five_percent_contamination(spark):
    item = generate_text(0, 13)
    texts = [
        f"{generate_text(1, 247)} {item}",
        f"{generate_text(2, 248)} {item}",
        item.rpartition(" ")[0],
        None,
    ]
    corpus_df = add_dirty_data(create_documents_df(spark, texts))
    clean_df = drop_contaminated(
        corpus_df, create_df(spark, "item_id long, text string", [(1, item)])
    )
    assert clean_df.columns == corpus_df.columns
    assert values(clean_df, "doc_id", "spans") == [
        (1, "mine"),
        (2, "mine"),
        (3, "mine"),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        create_documents_df(spark, ["a b"]),
        create_df(spark, "item_id long, text string", []),
    )
    assert values(result_df, "n_words", "n_hit", "contaminated") == [(2, 0, False)]
