"""Tests that token ids match the reference tokenizer and round-trip losslessly through Huffman-coded files."""

import os
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    add_dirty_data,
)
from tests.support import create_df, values
from tillhouse.llm.huffman import HuffmanCode, compute_code_lengths
from tillhouse.llm.token_files import (
    read_token_files,
    read_token_ranges,
    write_token_files,
)
from tillhouse.llm.tokenizing import TextEncoder

hypothesis_settings = settings(deadline=None, database=None, max_examples=200)
FRAGMENTS = [
    " ",
    " ",
    "\n",
    " ",
    " ",
    "\x85",
    "\x1c",
    "the",
    "'s",
    "'",
    "7",
    "é",
    "🙂",
    "<",
    "<|endoftext|>",
]


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = get_tokenizer_path(request.param).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer_on_full_texts(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == expected


@hypothesis_settings
@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_bits):
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    lengths = compute_code_lengths(np.array(counts), max_bits)
    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1
    assert (
        lengths @ counts
        == (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    )


def test_huffman_code_is_canonical():
    code = HuffmanCode(np.array([2, 1, 0, 3, 3], np.uint8))
    bits, checkpoints = code.encode(np.array([1, 0, 3, 4]), block=2)
    assert (f"{int.from_bytes(bits[:2]):016b}", checkpoints.tolist()) == (
        "0101101110000000",
        [0, 3],
    )
    with pytest.raises(ValueError, match="no code"):
        code.encode(np.array([2]), block=2)


@pytest.mark.parametrize("counts", [[0, 9], [2**power for power in range(40)]])
def test_blocks_decode_independently(counts):
    code = HuffmanCode(compute_code_lengths(np.array(counts), 24))
    token_ids = np.random.default_rng(0).choice(np.flatnonzero(counts), 700)
    bits, checkpoints = code.encode(token_ids, block=7)
    assert np.array_equal(
        code.decode(bits, checkpoints[::-1], 7).reshape(-1, 7)[::-1].ravel(), token_ids
    )


def test_token_files_store_all_documents_in_order_and_support_random_access(
    spark, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b " * 550_000,
        *(generate_text(seed, 50) for seed in range(60)),
    ]
    texts_by_id = {(i * 7919) % 101 - 30: text for i, text in enumerate(texts)}
    corpus_df = add_dirty_data(
        create_df(
            spark,
            DOCUMENT_SCHEMA,
            [(doc_id, text, None) for doc_id, text in texts_by_id.items()],
        )
    )
    write_token_files(
        corpus_df, tmp_path, get_tokenizer_path(), end_id=70_000, max_bits=12, block=16
    )

    tokenizer, all_token_ids, expected = (
        Tokenizer.from_file(str(get_tokenizer_path())),
        [],
        [],
    )
    for doc_id in sorted(texts_by_id):
        token_ids = [
            *tokenizer.encode(texts_by_id[doc_id] or "", add_special_tokens=False).ids,
            70_000,
        ]
        expected.append(
            (doc_id, len(all_token_ids), np.array(token_ids, "<u4").tobytes())
        )
        all_token_ids += token_ids
    assert values(read_token_files(spark, tmp_path)) == expected
    assert sum(file.stat().st_size for file in tmp_path.glob("*.huff")) < len(
        all_token_ids
    )

    num_tokens = len(all_token_ids)
    ranges = [
        (0, 1),
        (5, 9000),
        (2**20 - 3, 2**20 + 40),
        (num_tokens - 9000, num_tokens + 5),
    ]
    ranges_df = create_df(
        spark,
        "start long, end long",
        [*ranges, (0, 1), (7, 7), (None, 3), (num_tokens, num_tokens + 1)],
    )
    assert values(read_token_ranges(ranges_df, tmp_path)) == [
        (start, end, all_token_ids[start:end]) for start, end in ranges
    ]
