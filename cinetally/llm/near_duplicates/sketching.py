"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding.

In round i every element of a set is hashed to one of t bins and to a value in [i, i + 1), and each
bin keeps its minimum value. A large set fills all bins in the first round, while a small one needs
more; once all bins are filled, later rounds cannot change the sketch. Rounds t to 2t - 1 assign all
elements to bin i - t, so no bin stays empty. Two sketches match in a bin with probability equal to
the sets' Jaccard similarity, and the number of matching bins is concentrated as for t independent
MinHashes, at a cost of O(n + t log t) instead of O(n t).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from cinetally.llm.common.arrays import splitmix64, lengths_to_parent_indices

EMPTY_SLOT = np.iinfo(np.uint64).max

_VALUE_BITS = 44


def compute_similarity_sketches(
    hash_sets: Sequence[np.ndarray], num_bins: int
) -> np.ndarray:
    """Return a row of ``num_bins`` values per set of 64-bit hashes, all ``EMPTY_SLOT`` if empty."""
    sketches = np.full((len(hash_sets), num_bins), EMPTY_SLOT)
    elements = np.concatenate(hash_sets)
    set_indices = lengths_to_parent_indices([len(hash_set) for hash_set in hash_sets])
    has_empty_bins = np.ones(len(hash_sets), bool)
    for round_no, salt in enumerate(splitmix64(np.arange(1, 2 * num_bins + 1))):
        hashes = splitmix64(elements ^ salt)
        hashed_bins = (hashes >> _VALUE_BITS).astype(np.int64) * num_bins >> (
            64 - _VALUE_BITS
        )
        bins = hashed_bins if round_no < num_bins else round_no - num_bins
        values = hashes & (2**_VALUE_BITS - 1) | round_no << _VALUE_BITS
        np.minimum.at(sketches.reshape(-1), set_indices * num_bins + bins, values)

        active_sets = np.flatnonzero(has_empty_bins)
        has_empty_bins[active_sets] = sketches[active_sets].max(axis=1) == EMPTY_SLOT
        is_active = has_empty_bins[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        if not len(elements):
            break
    return sketches


def compute_band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a signed 64-bit key per band of each sketch, seeded so different bands' keys differ."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for values in np.split(sketches, sketches.shape[1] // num_bands, axis=1):
        keys = splitmix64(splitmix64(keys) + values)
    return keys.view(np.int64)
