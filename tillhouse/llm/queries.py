"""Queries that run each corpus operator on a directory of Parquet tables and return results verifiable row by row.

The directory contains `documents` (doc_id, text, source), `labels` (doc_id, toxic), `benchmark` (item_id, text),
`embeddings` (vec_id, embedding) and `pages` (page_id, url, html).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    decontamination,
    mixing,
    near_duplicates,
    sharding,
    substrings,
    token_files,
    top_k,
    warc,
)
from tillhouse.llm.frames import assign_fold, read_table, checkpoint_df
from tillhouse.llm.katz import KatzModel
from tillhouse.llm.ngrams import add_one_scores
from tillhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tillhouse.sources.scratch import keeping_only_result, create_scratch_dir


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding, by inner product after quantisation."""
    vectors = read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", top_k.quantize("embedding").alias("vector")
    )
    queries = vectors.where(F.col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k.top_k_by_inner_product(vectors, queries, k=5)


@keeping_only_result
def token_file_checksums(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip all documents through token files and return each one's offset, token count and checksum."""
    output_dir = create_scratch_dir(spark)
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    token_files.write_token_files(
        read_table(spark, corpus_dir, "documents"), output_dir, tokenizer_file, end_id=0
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, with a count and digest of the matching items."""
    documents, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


@keeping_only_result
def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under a backoff model fit on 6 of 7 folds, with an add-one baseline."""
    documents = read_table(spark, corpus_dir, "documents")
    is_held_out = assign_fold(7) == 2
    model = KatzModel.fit(documents.where(~is_held_out), create_scratch_dir(spark))
    scores = model.score(documents).join(
        add_one_scores(documents, model.token_counts, model.lexicon), "doc_id"
    )
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on 4 of 5 folds of the labels."""
    documents, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    is_held_out = assign_fold(5) == 0
    scored = score_toxicity(
        documents, train_toxicity_model(documents, labels.where(~is_held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    documents = read_table(spark, corpus_dir, "documents")
    plan = mixing.plan_mix(documents, mixing.cyclic_weights(documents))
    sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def texts_without_repeats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's word counts and a digest of its remaining text."""
    deduplicated = substrings.remove_repeats(
        read_table(spark, corpus_dir, "documents"), window=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to one of 64 shards."""
    return sharding.assign_shards(read_table(spark, corpus_dir, "documents"))


@keeping_only_result
def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Round-trip all pages through deduplicated WARC files and return each page's record metadata."""
    output_dir = create_scratch_dir(spark)
    warc.write_archives(read_table(spark, corpus_dir, "pages"), output_dir)
    records = warc.read_archives(spark, output_dir).withColumn(
        "payload_bytes", F.octet_length("payload").cast("long")
    )
    resolved = warc.resolve_revisits(
        checkpoint_df(records.drop("payload", "url")), columns=("payload_bytes",)
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at a Jaccard threshold of 0.85 on three-word shingles."""
    documents = read_table(spark, corpus_dir, "documents")
    return near_duplicates.near_duplicate_classes(
        documents, shingle_words=3, similarity=0.85
    )
