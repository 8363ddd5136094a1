"""Split a task's texts into words without allocating a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    get_segment_positions,
    find_run_offsets,
    sorted_distinct,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 4 << 20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield slices of `batches` with about `target_bytes` of `column` data each. Rows are never split."""
    for batch in batches:
        row_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(find_run_offsets(row_offsets // target_bytes)):
            yield batch.slice(start, end - start)


def flatten_binary(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def to_binary_array(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets. This is the inverse of `flatten_binary`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each value, used as the canonical word identifier."""
    return np.fromiter(
        map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words. The words of text i are `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, *, lower: bool = False, separators: bytes = WHITESPACE
    ) -> "Words":
        """Split texts on runs of `separators` bytes. `lower` lowercases ASCII only. Null texts produce no words."""
        data, text_offsets = flatten_binary(texts)
        is_word_byte = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        inclusive_ends = np.flatnonzero(is_word_byte > continues_word[1:])
        word_bytes = data.translate(
            bytes(range(256)).lower() if lower else None, separators
        )
        return cls(
            to_binary_array(
                word_bytes, lengths_to_offsets(inclusive_ends - starts + 1)
            ),
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        encoded = self.values.dictionary_encode()
        return hash_values(encoded.dictionary)[encoded.indices.to_numpy()]

    def where(self, mask: np.ndarray) -> "Words":
        return Words(self.values.filter(mask), lengths_to_offsets(mask)[self.bounds])

    def stretches(self, starts: np.ndarray, lengths: np.ndarray) -> "Words":
        """Extract each given span of `values` as a separate text."""
        return Words(
            self.values.take(
                np.repeat(starts, lengths) + get_segment_positions(lengths)
            ),
            lengths_to_offsets(lengths),
        )

    def joined(self) -> pa.LargeBinaryArray:
        """Join the words of each text with single spaces."""
        word_lists = pa.LargeListArray.from_arrays(self.bounds, self.values)
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position within that text for each sliding window of `window_size` words."""
        windows_per_text = np.maximum(self.counts - window_size + 1, 0)
        return np.repeat(
            np.arange(len(windows_per_text)), windows_per_text
        ), get_segment_positions(windows_per_text)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` words by combining the word `hashes` over spans that double in size."""
    span_length = 1
    while span_length < window_size:
        step = min(span_length, window_size - span_length)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        span_length += step
    return hashes


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = Words.of(texts, lower=True)
    padding = np.where(words.counts > 0, np.maximum(shingle_size - words.counts, 0), 0)
    shingles = window_hashes(
        np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0), shingle_size
    )
    offsets = lengths_to_offsets(words.counts + padding).tolist()
    return [
        sorted_distinct(shingles[start : max(end - shingle_size + 1, start)])
        for start, end in pairwise(offsets)
    ]
