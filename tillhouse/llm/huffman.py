"""Length-limited canonical Huffman coding with independently decodable blocks."""

from functools import cached_property

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, find_run_offsets

# At this length, a code plus up to seven preceding bits fits in 32 bits, and the decoding table fits in 64 MB.
MAX_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_length` bits. Ids that do not occur get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). Each level pairs up the previous level's items
    and merges the resulting packages with the ids. An id's code length is the number of levels that select it.
    """
    ids = np.flatnonzero(counts)
    ids = ids[np.argsort(counts[ids], kind="stable")]
    if not 0 < max_length <= MAX_CODE_LENGTH or len(ids) > 1 << max_length:
        raise ValueError(
            f"{len(ids)} ids cannot be coded with a limit of {max_length} bits"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(ids) < 2:
        lengths[ids] = 1
        return lengths
    levels, weights = [], np.empty(0, np.int64)
    for _ in range(max_length):
        weights = np.concatenate([counts[ids], weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        levels.append(order < len(ids))
    num_selected = 2 * len(ids) - 2
    for is_leaf in reversed(levels):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code defined by `lengths`. Codes are assigned in order of increasing length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._longest = int(lengths.max(initial=1))
        self._ids = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        # Number of maximum-length bit patterns that have each id's code as a prefix.
        self._patterns = 1 << self._longest - lengths[self._ids].astype(np.int64)
        self._aligned = np.zeros(len(lengths), np.uint64)
        self._aligned[self._ids] = lengths_to_offsets(self._patterns)[:-1].view(
            np.uint64
        ) << np.uint64(64 - self._longest)

    def encode(self, ids: np.ndarray, block: int) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty array of ids, MSB first. Return the bytes and the bit offset of every `block`-th code."""
        lengths = self.lengths.take(ids)
        if not lengths.all():
            raise ValueError("an id has no code")
        offsets = lengths_to_offsets(lengths)[:-1]
        shifted_codes = self._aligned.take(ids) >> (offsets & 31).view(np.uint64)
        # At least one code starts in every 32-bit word, and a code may extend into the next word.
        word_pairs = np.bitwise_or.reduceat(
            shifted_codes, find_run_offsets(offsets >> 5)[:-1]
        )
        words = np.append(word_pairs >> np.uint64(32), np.uint64(0))
        words[1:] |= word_pairs & np.uint64(0xFFFFFFFF)
        return words.astype(">u4").tobytes(), offsets[::block]

    def decode(
        self, encoded: bytes, block_offsets: np.ndarray, block: int
    ) -> np.ndarray:
        """Decode `block` ids starting at each bit offset in `block_offsets`, vectorised across blocks.

        Ids decoded past the end of `encoded` are undefined.
        """
        padded = encoded + bytes(4)
        lookahead_words = np.ndarray(
            len(encoded) + 1, ">u4", padded, strides=(1,)
        ).astype(np.uint32)
        offsets = block_offsets.astype(np.int64)
        table = self._table
        entries = np.empty((block, len(block_offsets)), np.uint32)
        for step_entries in entries:
            patterns = lookahead_words.take(offsets >> 3, mode="clip") << (
                offsets & 7
            ).astype(np.uint32)
            step_entries[:] = table.take(patterns >> np.uint32(32 - self._longest))
            offsets += step_entries & np.uint32(31)
        return entries.T.ravel() >> np.uint32(5)

    @cached_property
    def _table(self) -> np.ndarray:
        """Map each bit pattern to the id whose code is its prefix, with the code length packed in the low five bits."""
        return np.repeat(
            (self._ids << 5 | self.lengths[self._ids]).astype(np.uint32), self._patterns
        )
