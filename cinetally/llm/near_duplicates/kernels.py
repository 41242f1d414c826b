"""Executor-side kernels for near-duplicate detection."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cinetally.llm.common import words
from cinetally.llm.common.arrays import (
    to_list_array,
    to_struct_array,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
)
from cinetally.llm.near_duplicates.sketching import (
    compute_band_keys,
    compute_similarity_sketches,
)

SIGNATURE_SCHEMA = "struct<n_shingles: bigint, digest: binary, bands: array<bigint>>"
EDGE_SCHEMA = "src bigint, dst bigint"


class DedupSettings(NamedTuple):
    """Shingling, similarity threshold and LSH settings for near-duplicate detection.

    Two documents match if the Jaccard similarity J of their shingle sets is at least ``percent``
    percent. The false negative rate is about (1 - J ** band_size) ** bands: with the defaults, one
    in eight million pairs at the threshold, and one in 10^10 at a similarity of 0.85.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_size: int = 5


def signatures(settings: DedupSettings, texts: pa.Array) -> pa.Array:
    """Return the size, 128-bit digest and LSH band keys of each text's shingle set."""
    shingle_sets = _hash_shingle_sets(settings, texts)
    band_keys = compute_band_keys(
        compute_similarity_sketches(shingle_sets, settings.bands * settings.band_size),
        settings.bands,
    )
    return to_struct_array(
        n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
        digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        bands=to_list_array(
            band_keys.reshape(-1), [settings.bands] * len(shingle_sets)
        ),
    )


def shingle_lists(settings: DedupSettings, texts: pa.Array) -> pa.Array:
    """Return the 64-bit hashes of each text's distinct shingles."""
    shingle_sets = _hash_shingle_sets(settings, texts)
    return to_list_array(
        np.concatenate(shingle_sets).view(np.int64), list(map(len, shingle_sets))
    )


def _hash_shingle_sets(settings: DedupSettings, texts: pa.Array) -> list[np.ndarray]:
    return list(
        words.shingle_hashes(words.split(pc.ascii_lower(texts)), settings.shingle_words)
    )


def verify_candidate_pairs(settings: DedupSettings, tile: pa.Table) -> pa.Table:
    """Return edges between the ``group`` values in a tile that are connected by verified pairs.

    Two documents are compared on their full shingle sets if they share a band and are not already
    connected. At most one edge is emitted per document, however many pairs meet the threshold.
    """
    texts = pc.ascii_lower(tile["text"].combine_chunks())
    shingle_sets = list(
        words.shingle_numbers(words.split(texts), settings.shingle_words)
    )
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    offsets = lengths_to_offsets(sizes)
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    groups = tile["group"].to_numpy()

    labels = groups.copy()
    in_current_set = np.zeros(shingles.max() + 1, bool)
    for i, current_set in enumerate(shingle_sets[:-1]):
        candidates = i + np.flatnonzero(labels[i:] != labels[i])
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        if len(candidates):
            candidate_shingles = shingles[
                concat_ranges(offsets[candidates], sizes[candidates])
            ]
            in_current_set[current_set] = True
            intersection_sizes = list_sums(
                in_current_set[candidate_shingles], sizes[candidates]
            )
            in_current_set[current_set] = False
            matches = candidates[
                100 * intersection_sizes
                >= settings.percent
                * (len(current_set) + sizes[candidates] - intersection_sizes)
            ]
            merge_mask = np.isin(labels, labels[[i, *matches]])
            labels[merge_mask] = labels[merge_mask].min()
    is_relabeled = labels != groups
    return pa.table({"src": groups[is_relabeled], "dst": labels[is_relabeled]})
