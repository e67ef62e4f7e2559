"""Locate pretrained tokenizer files and use them to encode texts as token ids."""

from __future__ import annotations

import itertools
import os
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from waybill.llm.words import EncodedWords, split_on_whitespace

_REMEMBERED_WORDS = 500_000
_WORDS_PER_CALL = 50
# A sentinel that is rare in real text. It is appended after each word in a batch to mark its end.
_WORD_SEPARATOR = "\x01"
_WHITESPACE_TEST_TEXT = " It's  one\tword,\n\nor 22\x0b\x0cof\r\nthem. "


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class TextEncoder:
    """Encodes texts as token ids using a ``tokenizers`` file, without adding special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. In
    that case each distinct word is encoded once and stored in a bounded cache. Only the driver
    reads the file; its contents are serialised to the executors with the encoder.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        ids_per_word = map(self._encode_whole, _WHITESPACE_TEST_TEXT.split())
        return self._encode_whole(_WHITESPACE_TEST_TEXT) == list(
            itertools.chain(*ids_per_word)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets delimiting each text."""
        if not self._drops_white_space:
            ids = pa.array(
                map(self._encode_whole, texts.to_pylist()), pa.list_(pa.uint32())
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        words = EncodedWords.of(*split_on_whitespace(texts.cast(pa.string())))
        ids = self._recall(words.distinct).take(words.codes)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds].astype(
            np.int64
        )

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_divided(
        self, words: Sequence[str], separator_ids: list[int]
    ) -> np.ndarray:
        """Return each word's ids followed by -1, in one call unless the separator is ambiguous."""
        ids = np.array(
            self._encode_whole(f" {_WORD_SEPARATOR} ".join([*words, ""])), np.int64
        )
        if len(separator_ids) == 1 and np.count_nonzero(ids == separator_ids[0]) == len(
            words
        ):
            return np.where(ids == separator_ids[0], -1, ids)
        return np.concatenate([[*self._encode_whole(word), -1] for word in words])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        separator_ids = self._encode_whole(_WORD_SEPARATOR)
        batches = itertools.batched(words.to_pylist(), _WORDS_PER_CALL)
        ids = np.concatenate(
            [[-1], *(self._encode_divided(batch, separator_ids) for batch in batches)]
        )
        offsets = np.flatnonzero(ids < 0) - np.arange(len(words) + 1)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids[ids >= 0].astype(np.uint32)
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct ``words``, tokenizing only the cache misses."""
        if len(self._known_words) > _REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so keep the oldest entries and evict the rest.
            self._known_words = self._known_words[: _REMEMBERED_WORDS // 2]
            self._known_ids = self._known_ids[: _REMEMBERED_WORDS // 2]
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(words.take(misses))]
        )
        self._known_words = pa.concat_arrays([self._known_words, words.take(misses)])
        return self._known_ids.take(cache_indices)
