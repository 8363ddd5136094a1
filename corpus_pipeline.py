"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes (spark, docs, sf_dir) and returns the documents for the next stage. `sf_dir` is the directory
containing the `documents`, `labels` and `benchmark` Parquet tables. Each stage's output is materialized before the
next stage reads it, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.frames import read_table
from tillhouse.llm.mixing import cyclic_weights, mix_sources
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.toxicity import drop_toxic, train_toxicity_model
from tillhouse.sources.scratch import keeping_only_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled subset of `docs` and drop the documents it predicts are toxic.

    Each row is scored on its full text, with null treated as empty. If no documents are labelled, all rows are kept.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Null and blank texts are never clustered and are kept. Rows are deduplicated by id, and null ids are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3, 1, ..., targeting the input's total word count.

    A document appears up to three times. The null source is ordered last. A document with no words appears once per
    full pass over its source.
    """
    return mix_sources(docs, cyclic_weights(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to one of 64 shards, overwriting any `shard` column. Copies of a document share a shard."""
    return assign_shards(docs, 64)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Extra columns are passed through, and empty input produces empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keeping_only_result(stage)(spark, docs, sf_dir)
    return docs
