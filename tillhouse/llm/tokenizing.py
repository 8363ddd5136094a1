"""Encode a task's texts as token ids using a tokenizer in the `tokenizers` library format."""

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.words import to_binary_array, flatten_binary

_MAX_CACHED_PIECES = 1 << 19
_PIECES_PER_CALL = 256
# UTF-8 leading bytes of all whitespace and control characters.
_POSSIBLE_WHITESPACE_BYTES = [*range(33), 0xC2, 0xE1, 0xE2, 0xE3]


class TextEncoder:
    """Encode texts to the same ids as tokenizing each in full, without padding, truncation or adding special tokens.

    A byte-level BPE tokenizer never merges a word's leading space with the preceding text, so texts are split
    at those spaces and each distinct piece is tokenized once. Other tokenizers receive the full texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            _POSSIBLE_WHITESPACE_BYTES
            + [token.content.encode()[0] for token in added_tokens.values()]
        ] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets into them. Null texts produce no tokens."""
        data, text_offsets = flatten_binary(texts)
        if not self._is_byte_level():
            token_ids = [
                self._ids(data[start:end]) for start, end in pairwise(text_offsets)
            ]
            return np.concatenate(token_ids), lengths_to_offsets(
                list(map(len, token_ids))
            )
        split_offsets = self._cuts(data, text_offsets)
        pieces = to_binary_array(data, split_offsets).dictionary_encode()
        distinct_encodings = pa.array(
            self._piece_ids(pieces.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        token_ids, piece_offsets = flatten_binary(
            distinct_encodings.take(pieces.indices)
        )
        return (
            np.frombuffer(token_ids, np.uint32),
            piece_offsets[np.searchsorted(split_offsets, text_offsets)] // 4,
        )

    def _is_byte_level(self) -> bool:
        tokenizer = self._tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and all(
                tokenizer.token_to_id(char) is not None
                for char in pre_tokenizer.alphabet()
            )
            and not any(
                token.lstrip or token.rstrip or " " in token.content
                for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        byte_values = np.frombuffer(data + bytes(2), np.uint8)
        is_split_point = (byte_values[:-1] == ord(" ")) & self._starts_word.take(
            byte_values[1:]
        )
        is_split_point[text_offsets - 1] = False
        is_split_point[text_offsets] = True
        return np.flatnonzero(is_split_point)

    def _piece_ids(self, pieces: np.ndarray) -> list[bytes]:
        """Return each piece's token ids as bytes. Uncached words are concatenated, as long strings tokenize faster."""
        encodings = list(map(self._known.get, pieces))
        uncached_indices = [
            index for index, token_ids in enumerate(encodings) if token_ids is None
        ]
        word_indices = []
        for index in uncached_indices:
            piece = pieces[index]
            if len(piece) > 1 and piece[0] == ord(" ") and self._starts_word[piece[1]]:
                word_indices.append(index)
            else:
                encodings[index] = self._ids(piece).tobytes()
        for batch_start in range(0, len(word_indices), _PIECES_PER_CALL):
            batch_indices = word_indices[batch_start : batch_start + _PIECES_PER_CALL]
            token_ids = self._ids(b"".join(pieces[batch_indices]))
            token_offsets = np.searchsorted(
                lengths_to_offsets(self._token_bytes[token_ids]),
                lengths_to_offsets(list(map(len, pieces[batch_indices]))),
            )
            data = token_ids.tobytes()
            for index, (start, end) in zip(
                batch_indices, pairwise((4 * token_offsets).tolist()), strict=True
            ):
                encodings[index] = data[start:end]
        self._known.update(
            (pieces[index], encodings[index])
            for index in uncached_indices[: _MAX_CACHED_PIECES - len(self._known)]
        )
        return encodings

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)
