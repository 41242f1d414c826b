"""Executor-side tokenization using the ``tokenizers`` library."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cinetally.llm.common import words
from cinetally.llm.common.arrays import to_list_array, list_sums
from cinetally.llm.common.tokenizer_files import is_word_bpe

_MEMO_BYTES = 64 * 2**20
_WORDS_PER_CALL = 256


class TextEncoder:
    """Encodes full texts using a tokenizer's JSON definition, without adding special tokens.

    A word-level BPE drops whitespace and never merges across it, so token ids are cached per word
    and the library is called only on cache misses. Other tokenizers receive each text unchanged.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._separator = next(iter(config["added_tokens"]), None)
        self._by_word = is_word_bpe(config) and self._separator is not None
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._by_word:
            return self._each(texts.to_pylist())
        split = words.split(texts)
        ids_per_word = self._recall(split.dictionary).take(split.codes)
        lengths = list_sums(ids_per_word.value_lengths().to_numpy(), split.lengths)
        return to_list_array(ids_per_word.flatten(), lengths)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = self._each([])

    def _recall(self, unique_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        cache_indices = words.find_indices(self._words, unique_words)
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._words) + np.arange(is_miss.sum())
        misses = unique_words.filter(is_miss)
        misses_np = misses.to_numpy(zero_copy_only=False)
        batches = (
            misses_np[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._together, batches)])
        self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices)

    def _together(self, word_batch: np.ndarray) -> pa.ListArray:
        """Encode a batch of words in one call, appending a special token to each as a separator."""
        separator = self._separator["content"]
        ids = np.array(self._ids_of(separator.join(chain(word_batch, [""]))), np.int32)
        word_ends = np.flatnonzero(ids == self._separator["id"])
        if len(word_ends) != len(word_batch):
            return self._each(word_batch)
        return to_list_array(
            np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
        )

    def _each(self, texts: list[str] | np.ndarray) -> pa.ListArray:
        return pa.array(map(self._ids_of, texts), pa.list_(pa.int32()), size=len(texts))

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids
