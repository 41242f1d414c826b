"""Vectorized word tokenization and shingling of text batches, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cinetally.llm.common.arrays import (
    factorize,
    splitmix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts, where ``codes`` index into a ``dictionary`` of distinct words."""

    dictionary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, lengths: np.ndarray) -> TokenizedTexts:
        """Dictionary-encode a flat array of words, given the word count of each text."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the byte offsets of non-null texts."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of :func:`to_utf8_buffers`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def split_with_offsets(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Like :func:`split`, but also return each word's offset in the :func:`to_utf8_buffers` data."""
    data, offsets = to_utf8_buffers(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    byte_lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    words = from_utf8_buffers(data[in_word], lengths_to_offsets(byte_lengths))
    return TokenizedTexts.of(words, np.diff(np.searchsorted(starts, offsets))), starts


def split(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    return split_with_offsets(texts)[0]


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))


def find_indices(values: pa.Array, queries: pa.Array) -> np.ndarray:
    """Return the index in ``values`` of each query, or -1 if absent. Queries must be distinct."""
    # Build the hash table on the queries, which are usually the much smaller side.
    query_indices = (
        pc.index_in(values, value_set=queries).fill_null(len(queries)).to_numpy()
    )
    indices = np.full(len(queries) + 1, -1)
    indices[query_indices] = np.arange(len(values))
    return indices[:-1]


def shingle_hashes(words: TokenizedTexts, size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``size``-word shingles.

    A text with fewer than ``size`` words forms a single shingle. A text with no words has none.
    """
    padded, starts, counts = _build_shingle_windows(words, size)
    word_hashes = np.append(np.uint64(0), hash_strings(words.dictionary))[padded]
    hashes = word_hashes[: len(padded) - size + 1].copy()
    for offset in range(1, size):
        hashes *= 0x9E3779B97F4A7C15
        hashes += word_hashes[offset : offset + len(hashes)]
    return _iter_sorted_sets(splitmix64(hashes[starts]), counts)


def shingle_numbers(words: TokenizedTexts, size: int) -> Iterator[np.ndarray]:
    """Like :func:`shingle_hashes`, but yield small, collision-free integer IDs.

    The IDs are only comparable within this batch of texts.
    """
    padded, starts, counts = _build_shingle_windows(words, size)
    shingle_ids = padded[starts]
    for offset in range(1, size):
        shingle_ids, _ = factorize(
            shingle_ids.astype(np.int64) << 32 | padded[starts + offset]
        )
    return _iter_sorted_sets(shingle_ids, counts)


def _build_shingle_windows(
    words: TokenizedTexts, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded word codes, the shingle start indices and the shingle count per text.

    The codes are 1-based, with ``size`` zeros of padding after each text.
    """
    padded = np.zeros(len(words.codes) + size * len(words.lengths), np.int32)
    padded[
        np.arange(len(words.codes)) + size * lengths_to_parent_indices(words.lengths)
    ] = (words.codes + 1)
    counts = np.maximum(words.lengths - size + 1, words.lengths > 0)
    return (
        padded,
        concat_ranges(lengths_to_offsets(words.lengths + size)[:-1], counts),
        counts,
    )


def _iter_sorted_sets(values: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    offsets = lengths_to_offsets(counts).tolist()
    for start, end in zip(offsets, offsets[1:]):
        sorted_values = np.sort(values[start:end])
        is_first = np.ones(end - start, bool)
        is_first[1:] = sorted_values[1:] != sorted_values[:-1]
        yield sorted_values[is_first]
