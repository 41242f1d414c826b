"""Per-word features for language identification: Unicode script and hashed character n-grams."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cinetally.llm.common.arrays import splitmix64

FEATURE_COUNT = 2**17
MAX_NGRAM_LENGTH = 4

# The main Unicode code point ranges of each script, with inclusive bounds.
SCRIPT_RANGES = {
    "other": [],
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
SCRIPT_COUNT = len(SCRIPT_RANGES)

_WORD_BOUNDARY = ord(" ")


class WordFeatures(NamedTuple):
    """Letter count and dominant script per word, and word index and feature index per n-gram."""

    letters: np.ndarray
    script: np.ndarray
    gram_word: np.ndarray
    gram_feature: np.ndarray


def extract_word_features(words: pa.Array) -> WordFeatures:
    """Extract features from words, which must not contain whitespace.

    Characters other than letters and combining marks are treated as word boundaries.
    """
    joined = " ".join(["", *words.to_numpy(zero_copy_only=False), ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    word_indices = np.cumsum(code_points == _WORD_BOUNDARY, dtype=np.int32) - 1
    normalized, script_ids = _classify_code_points(code_points)

    is_letter = script_ids >= 0
    script_counts = np.bincount(
        word_indices[is_letter] * SCRIPT_COUNT + script_ids[is_letter],
        minlength=len(words) * SCRIPT_COUNT,
    ).reshape(-1, SCRIPT_COUNT)
    return WordFeatures(
        script_counts.sum(axis=1),
        script_counts.argmax(axis=1),
        *_extract_ngrams(normalized, word_indices),
    )


def _classify_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points and their script IDs, which are -1 for non-letters.

    Letters and marks are lowercased, and all other characters become word boundaries.
    """
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    normalized = np.full(distinct_code_points[-1] + 1, _WORD_BOUNDARY, np.uint32)
    is_letter = np.zeros(len(normalized), bool)
    for code_point in distinct_code_points.tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            normalized[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    script_ids = np.zeros(len(normalized), np.int8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values()):
        for first, last in ranges:
            script_ids[first : last + 1] = script_id
    return normalized[code_points], np.where(is_letter, script_ids, -1)[code_points]


def _extract_ngrams(
    code_points: np.ndarray, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hashed feature index of each character n-gram.

    N-grams that consist only of word boundaries, or have one in their interior, are skipped.
    """
    is_boundary = code_points == _WORD_BOUNDARY
    hashes = np.zeros(len(code_points), np.uint64)
    all_boundaries = np.ones(len(code_points), bool)
    has_inner_boundary = np.zeros(len(code_points), bool)
    ngram_words, ngram_features = [], []
    for offset in range(min(MAX_NGRAM_LENGTH, len(code_points))):
        count = len(code_points) - offset
        hashes = splitmix64(hashes[:count] + code_points[offset:])
        all_boundaries = all_boundaries[:count] & is_boundary[offset:]
        has_inner_boundary = has_inner_boundary[:count] | (
            offset > 1 and is_boundary[offset - 1 : -1]
        )
        starts = np.flatnonzero(~(all_boundaries | has_inner_boundary))
        ngram_words.append(word_indices[starts])
        ngram_features.append((hashes[starts] & (FEATURE_COUNT - 1)).astype(np.int32))
    return np.concatenate(ngram_words), np.concatenate(ngram_features)
