"""Tests that the toxicity classifier learns synthetic insults from labels and detects them in unseen texts."""

import pytest

from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_dirty_data,
)
from tests.support import create_df, values
from tillhouse.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def sample(seed: int) -> str:
    text = generate_text(seed, 10 + 37 * seed % 900)
    return f"{text} {INSULTS[seed % 3]}." if seed % 5 == 0 else text


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    texts = [*map(sample, range(400)), *EDGE_CASE_TEXTS]
    labels = [
        (doc_id, int(doc_id < 400 and doc_id % 5 == 0)) for doc_id in range(len(texts))
    ]
    dirty_labels = [(0, 0), (1, None), (None, 1), (9999, 1)]
    return train_toxicity_model(
        add_dirty_data(create_documents_df(spark, texts)),
        create_df(spark, LABEL_SCHEMA, labels + dirty_labels),
    )


def test_classifies_unseen_texts_before_and_after_json_round_trip(spark, model):
    unseen_df = create_documents_df(spark, map(sample, range(1000, 1200)))
    scores = values(score_toxicity(unseen_df, model), "doc_id", "score")
    assert [score >= 0.5 for _, score in scores] == [
        doc_id % 5 == 0 for doc_id in range(200)
    ]
    assert (
        values(
            score_toxicity(unseen_df, ToxicityModel.from_json(model.to_json())),
            "doc_id",
            "score",
        )
        == scores
    )


def test_detects_variants_and_insult_at_end_of_long_text_and_keeps_edge_cases(
    spark, model
):
    texts = [
        f"{generate_text(1, 60_000)} You DUNDERHEAD!",
        "such blockheads",
        generate_text(1, 60_000),
        *EDGE_CASE_TEXTS,
    ]
    corpus_df = add_dirty_data(create_documents_df(spark, texts))
    non_toxic_df = drop_toxic(corpus_df, model)
    assert values(non_toxic_df) == [
        row for row in values(corpus_df) if row[1] not in texts[:2]
    ]


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1 / 3), ([(0, 0), (1, 0)], 1 / 5), ([(0, 1), (1, 1)], 3 / 5)],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    corpus_df = create_documents_df(spark, ["some words", "some words", None])
    scored_df = score_toxicity(
        corpus_df,
        train_toxicity_model(corpus_df, create_df(spark, LABEL_SCHEMA, labels)),
    )
    assert values(scored_df, "score") == [(pytest.approx(score),)] * 3
