"""Tests for the report queries and the corpus pipeline, run against a directory of tables."""

import os
import subprocess
import sys
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    add_dirty_data,
    run_reference_query,
    write_corpus,
)
from tests.support import values
from tillhouse.llm import queries
from tillhouse.llm.frames import read_table, checkpoint_df
from tillhouse.llm.parcels import Buckets

EXACT_QUERIES = [
    queries.nearest_embeddings,
    queries.benchmark_contamination,
    queries.texts_without_repeats,
    queries.near_duplicate_components,
]
OTHER_QUERIES = [
    queries.token_file_checksums,
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.source_mix,
    queries.document_shards,
    queries.archived_pages,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("report", EXACT_QUERIES)
def test_report_matches_reference_query(spark, sample_dir, report):
    assert values(report(spark, sample_dir)) == run_reference_query(
        report.__name__, sample_dir
    )


@pytest.mark.parametrize("report", EXACT_QUERIES + OTHER_QUERIES)
def test_empty_tables_produce_no_rows(spark, tmp_path, report):
    assert report(spark, write_corpus(tmp_path)).collect() == []


def test_checksums_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    offset, expected = 0, []
    for document in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        token_ids = [
            *tokenizer.encode(document["text"] or "", add_special_tokens=False).ids,
            0,
        ]
        expected.append(
            (
                document["doc_id"],
                offset,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4")),
            )
        )
        offset += len(token_ids)
    assert values(queries.token_file_checksums(spark, sample_dir)) == expected


def test_language_model_beats_baseline_on_held_out_texts(spark, sample_dir):
    rows = values(queries.language_model_scores(spark, sample_dir))
    expected = run_reference_query("add_one_scores", sample_dir)
    assert [row[:-1] for row in rows] == [
        (*row[:-1], pytest.approx(row[-1], rel=1e-10)) for row in expected
    ]
    baseline_score, model_score = np.sum([row[-2:] for row in rows if row[1]], axis=0)
    assert baseline_score < model_score < 0


def test_toxicity_predictions_are_accurate_on_held_out_texts(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        values(scored_df.where("held_out"), "toxic", "predicted")
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        >= 0.95 * confusion_matrix.total()
    )
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0]


def test_each_pipeline_stage_drops_only_expected_documents(spark, tmp_path):
    clean = [
        *(generate_text(seed, 80 + seed) for seed in range(120)),
        *EDGE_CASE_TEXTS[:4],
    ]
    question = generate_text(500, 30)
    toxic = [
        f"{generate_text(seed, 90)} {INSULTS[seed % 3]}" for seed in range(200, 245)
    ]
    duplicates = [clean[0], apply_random_edits(clean[100], 0, 1)]
    contaminated = [f"{generate_text(300, 100)} {question.title()}?"]
    texts = clean + contaminated + duplicates + toxic
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, ["books", "web", None][doc_id % 3])
            for doc_id, text in enumerate(texts)
        ],
        labels=[(doc_id, int(text in toxic)) for doc_id, text in enumerate(texts[:-6])],
        benchmark=[(1, question)],
    )
    docs_df = add_dirty_data(read_table(spark, corpus_dir, "documents"))
    columns, ids_by_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = checkpoint_df(stage(spark, docs_df, corpus_dir))
        ids_by_stage.append([doc_id for (doc_id,) in values(docs_df, "doc_id")])
    assert set(ids_by_stage[0]) == {
        None,
        *range(len(clean + contaminated + duplicates)),
    }
    assert ids_by_stage[1:3] == [
        list(range(len(clean + contaminated))),
        list(range(len(clean))),
    ]
    assert ids_by_stage[3] == ids_by_stage[4] and docs_df.columns == [*columns, "shard"]

    total_words = sum(len((text or "").split()) for text in clean)
    word_counts_df = docs_df.groupBy("source").agg(
        F.sum(F.regexp_count("text", F.lit(r"\S+")))
    )
    assert values(word_counts_df) == [
        (None, round(total_words / 2)),
        ("books", round(total_words / 6)),
        ("web", round(total_words / 3)),
    ]


def test_pickled_task_runs_without_library_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        partial(Buckets(2).parcels, np.arange(2), [np.arange(2)])
    )
    script = "import pickle, sys; sys.modules['tillhouse'] = None; pickle.load(sys.stdin.buffer)()"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path, check=True
    )
