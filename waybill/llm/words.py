"""Vectorised word tokenization that avoids creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Maps A-Z to a-z, and every non-alphanumeric ASCII byte to a space.
ASCII_NORMALIZATION_TABLE = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
).lower()

# Matches a character from a script written without spaces, or a non-ASCII separator.
_UNICODE_BOUNDARY_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pN\pM]"


class EncodedWords(NamedTuple):
    """The flattened words of a batch of texts, dictionary-encoded as indices into ``distinct``.

    The words of text ``i`` are ``codes[bounds[i] : bounds[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, bounds: np.ndarray) -> EncodedWords:
        """Dictionary-encode ``words``."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, indexed by word code, over the words of each text."""
        return np.diff(prefix_sums(values[self.codes])[self.bounds])


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``values``, with a leading zero."""
    return np.concatenate([[0], np.cumsum(values)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within the group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - prefix_sums(counts)[group_ids]


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their ``len(texts) + 1`` offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def strings_from_buffer(
    data, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array of the strings between consecutive ``offsets`` in buffer ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning the flattened tokens and each text's offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    token_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return token_lists.flatten(), prefix_sums(
        token_lists.value_lengths().fill_null(0).to_numpy()
    )


def tokenize_words(texts: pa.Array) -> EncodedWords:
    """Split into lowercase alphanumeric words. Each Chinese or Japanese character is one word."""
    data, offsets = to_utf8_buffer(
        pc.replace_substring_regex(texts, _UNICODE_BOUNDARY_PATTERN, r" \1 ")
    )
    normalized = strings_from_buffer(
        data.translate(ASCII_NORMALIZATION_TABLE), offsets, pa.string()
    )
    return EncodedWords.of(*split_on_whitespace(pc.utf8_lower(normalized)))
