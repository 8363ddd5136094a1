"""Tests for word splitting and shuffling packed records."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words_of
from tests.support import create_df, values
from tillhouse.llm.files import prepare_output_dir, published
from tillhouse.llm.frames import deduplicate_by_id, checkpoint_df
from tillhouse.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    Buckets,
    concat_records,
    unpack_buckets,
)
from tillhouse.llm.words import Words

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.none() | st.text("aBÉ \t\n\x0b\x1c "), min_size=1), st.booleans())
def test_word_splitting_matches_bytes_split(texts, lower):
    words = Words.of(pa.array(["before", *texts], pa.string())[1:], lower=lower)
    actual = [
        words.values[start:end].to_pylist() for start, end in pairwise(words.bounds)
    ]
    assert actual == [words_of(text, lower) for text in texts]


@hypothesis_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1))
def test_packing_round_trips_int64_values(numbers):
    records = [
        np.array(numbers),
        np.array(sorted(numbers)),
        np.zeros(len(numbers), np.int64),
    ]
    for _, blocks in unpack_buckets([Buckets(1).parcels(records[2], records)]):
        assert np.array_equal(concat_records(blocks), records)


def test_multi_stage_shuffle_routes_records_to_their_buckets(spark):
    buckets = Buckets(23, fan_out=3)

    def pack_batches(batches):
        for batch in batches:
            numbers = batch["id"].to_numpy()
            yield buckets.parcels(numbers % 23, [numbers])

    def unpack_batches(batches):
        for bucket, blocks in unpack_buckets(batches):
            (numbers,) = concat_records(blocks)
            yield pa.record_batch({"bucket": [bucket], "numbers": [np.sort(numbers)]})

    packed_df = buckets.gather(
        spark.range(0, 500, numPartitions=3).mapInArrow(
            pack_batches, PACKED_BLOCK_SCHEMA
        )
    )
    unpacked_df = packed_df.mapInArrow(
        unpack_batches, "bucket long, numbers array<long>"
    )
    assert values(unpacked_df) == [
        (bucket, list(range(bucket, 500, 23))) for bucket in range(23)
    ]


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (None, "d")]
    forward_df, reversed_df = (
        deduplicate_by_id(create_df(spark, "doc_id long, place string", data))
        for data in (rows, rows[::-1])
    )
    assert values(forward_df) == values(reversed_df)
    assert values(forward_df, "doc_id") == [(1,), (2,)]


def test_checkpoint_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    assert checkpoint_df(spark.range(3)).count() == 3
    assert spark.conf.getAll == original_conf


def test_failed_write_leaves_no_file_and_non_empty_output_dir_is_rejected(
    spark, tmp_path
):
    output_dir = prepare_output_dir(spark, tmp_path / "50% off")
    with pytest.raises(InterruptedError), published(f"{output_dir}/part") as file:
        file.write(b"half")
        raise InterruptedError
    for content in (b"first", b"second"):
        with published(f"{output_dir}/part") as file:
            file.write(content)
    assert [path.read_bytes() for path in (tmp_path / "50% off").iterdir()] == [
        b"second"
    ]
    with pytest.raises(FileExistsError):
        prepare_output_dir(spark, output_dir)
