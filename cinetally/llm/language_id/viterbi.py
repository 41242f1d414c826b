"""Vectorized Viterbi decoding over a batch of word sequences."""

from __future__ import annotations

import numpy as np

from cinetally.llm.common.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, prior: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the label of each word on the highest-scoring path through its sequence.

    ``scores`` has one row per word, with the sequences concatenated, and one column per label. A
    path's score is the ``prior`` of its first label plus its word scores, minus ``penalty`` for
    each label switch. Ties prefer keeping the same label, then the lowest label.
    """
    # Step t processes word t of each sequence. Sorting longest first makes the active ones a prefix.
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    sequence_ranks = concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
    order = lengths_to_offsets(lengths)[longest_first][
        sequence_ranks
    ] + lengths_to_parent_indices(batch_sizes)
    step_offsets = lengths_to_offsets(batch_sizes).tolist()
    steps = list(zip(step_offsets, step_offsets[1:]))

    trellis = scores[order].T.copy()
    prev_scores = np.repeat(prior[:, None], len(lengths), axis=1).astype(scores.dtype)
    for start, end in steps:
        step_scores = trellis[:, start:end]
        step_scores += prev_scores[:, : end - start]
        step_scores -= step_scores.max(axis=0)
        prev_scores = np.maximum(step_scores, -penalty)

    path = trellis.argmax(axis=0)
    keeps_label = trellis >= -penalty
    for (start, _), (next_start, end) in zip(steps[-2::-1], steps[::-1]):
        positions = np.arange(start, start + end - next_start)
        next_labels = path[next_start:end]
        np.copyto(
            path[start : start + end - next_start],
            next_labels,
            where=keeps_label[next_labels, positions],
        )

    labels = np.empty(len(order), np.int64)
    labels[order] = path
    return labels
