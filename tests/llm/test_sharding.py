"""Tests that the shard lookup table is balanced and remaps few slots when the set of shards changes."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, add_dirty_data
from tests.support import values
from tillhouse.llm.sharding import assign_shards, build_lookup_table, write_shards


def test_lookup_table_has_prime_size_and_is_balanced_within_one_slot():
    table = build_lookup_table(7, min_slots=1000)
    assert len(table) == 1009
    assert sorted(Counter(table).values()) == [144] * 6 + [145]


def test_removing_a_shard_remaps_few_slots_of_other_shards():
    before = build_lookup_table(20)
    after = build_lookup_table([shard for shard in range(20) if shard != 4])
    assert sum(
        old not in (new, 4) for old, new in zip(before, after, strict=True)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(("shards", "min_slots"), [(0, 100), (101, 100), (2, 10**9)])
def test_rejects_invalid_shard_or_slot_counts(shards, min_slots):
    with pytest.raises(ValueError, match="a slot for every shard"):
        build_lookup_table(shards, min_slots)


def test_sharding_preserves_rows_and_colocates_equal_keys(spark, tmp_path):
    corpus_df = add_dirty_data(create_documents_df(spark, EDGE_CASE_TEXTS * 20))
    write_shards(
        assign_shards(corpus_df.withColumn("shard", F.lit("old")), 4),
        tmp_path / "shards",
    )
    sharded_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(sharded_df.drop("shard")) == values(corpus_df)
    assignments = set(values(sharded_df, "doc_id", "shard"))
    assert len(assignments) == len(dict(assignments)) and set(
        dict(assignments).values()
    ) == {0, 1, 2, 3}


def test_shard_assignment_is_balanced_and_avoids_shuffle(spark, capsys):
    sharded_df = assign_shards(spark.range(64_000), key="id")
    sharded_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert all(
        850 < row_count < 1150
        for _, row_count in sharded_df.groupBy("shard").count().collect()
    )
