"""Compile a BPE merge list into a deterministic transducer from a word's bytes to its token count.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*, meaning that encoding their concatenation yields the same two tokens. Valid encodings
therefore form a regular language (Berglund, Martens and van der Merwe, "Constructing a BPE
tokenization DFA", 2024). A nondeterministic automaton can guess the token boundaries and check each
token against the previous one; exactly one path is accepted.

The automaton is determinized by subset construction. A state is a set of *hypotheses*, each holding
a token prefix, the candidate tokens that can complete it, and the number of completed tokens not
yet emitted. A transition emits the number of tokens that all hypotheses have completed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict

import numpy as np

# (current token prefix, bitmask over the tokens with that prefix, pending token count)
Hypothesis = tuple[bytes, int, int]
WordState = tuple[Hypothesis, ...]

_MASK_CACHE_SIZE = 4_096
_NO_MERGE_RANK = 2**31


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes.

    Printable bytes represent themselves; the rest use code points starting at U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }


class MergeTransducer:
    """Transducer compiled from the ``model`` section of a byte-level BPE with an end-of-word suffix.

    Words never contain spaces, so the suffix is represented internally as a space.
    """

    def __init__(self, model: dict) -> None:
        alphabet = _byte_alphabet()
        suffix = model["end_of_word_suffix"]
        token_bytes = {
            char: bytes([byte]) for char, byte in alphabet.items() if byte != 0x20
        }
        token_bytes |= {
            char + suffix: data + b" " for char, data in token_bytes.items()
        }
        if not token_bytes.keys() <= model["vocab"].keys():
            raise ValueError("the vocabulary lacks some bytes")
        merges = []
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left + right in token_bytes
                or left not in token_bytes
                or right not in token_bytes
            ):
                raise ValueError(
                    f"the merge of {left!r} and {right!r} is repeated or too early"
                )
            token_bytes[left + right] = token_bytes[left] + token_bytes[right]
            merges.append((token_bytes[left], token_bytes[right]))

        # Sorting makes tokens with a common prefix contiguous, so a bit shift can slice a mask.
        self._tokens = sorted(token_bytes.values())
        self._made_by = {
            left + right: (rank, right) for rank, (left, right) in enumerate(merges)
        }
        self._index_conflicts(merges)
        self._masks: dict[bytes, int] = {}
        self._ranges = {b"": (0, len(self._tokens))}
        self.start: WordState = ((b"", (1 << len(self._tokens)) - 1, 0),)

    def _index_conflicts(self, merges: list[tuple[bytes, bytes]]) -> None:
        """For each merge, index the tokens that still start with its right part when it applies.

        Tokens form a forest in which each token's parent is its left part. In depth-first order,
        visiting later merges first, those tokens form a contiguous range starting at the right part.
        """
        children = defaultdict(list)
        for rank, (left, right) in enumerate(merges):
            children[left].append((rank, left + right))
        subtree_sizes = dict.fromkeys(self._tokens, 1)
        for left, right in reversed(merges):
            subtree_sizes[left] += subtree_sizes[left + right]
        dfs_index: dict[bytes, int] = {}
        stack = [token for token in self._tokens if token not in self._made_by]
        while stack:
            token = stack.pop()
            dfs_index[token] = len(dfs_index)
            stack.extend(child for _, child in children.get(token, ()))

        conflicts = defaultdict(list)
        for rank, (left, right) in enumerate(merges):
            right_children = children.get(right, ())
            num_earlier = bisect_left(right_children, (rank,))
            end = (
                dfs_index[right_children[num_earlier - 1][1]]
                if num_earlier
                else dfs_index[right] + subtree_sizes[right]
            )
            conflicts[left].append((rank, dfs_index[right], end))
        self._conflicts = {left: np.array(ranges) for left, ranges in conflicts.items()}
        self._places = np.array([dfs_index[token] for token in self._tokens])

    def _compatible_after(self, token: bytes) -> int:
        """Return the bitmask of tokens that can follow ``token`` with no merge across the boundary."""
        if token not in self._masks:
            if len(self._masks) >= _MASK_CACHE_SIZE:
                self._masks.clear()
            deltas = np.zeros(len(self._tokens) + 1, np.int32)
            suffix, rank_limit = token, _NO_MERGE_RANK
            while suffix:
                if (conflicts := self._conflicts.get(suffix)) is not None:
                    _, starts, ends = conflicts[conflicts[:, 0] < rank_limit].T
                    np.add.at(deltas, starts, 1)
                    np.add.at(deltas, ends, -1)
                rank_limit, suffix = self._made_by.get(suffix, (0, b""))
            is_compatible = (deltas.cumsum(dtype=np.int32) == 0)[self._places]
            self._masks[token] = int.from_bytes(
                np.packbits(is_compatible, bitorder="little"), "little"
            )
        return self._masks[token]

    def _range(self, prefix: bytes) -> tuple[int, int]:
        """Return the start index and number of the tokens that begin with ``prefix``."""
        if (token_range := self._ranges.get(prefix)) is None:
            start = bisect_left(self._tokens, prefix)
            # 0xFF never occurs in UTF-8, so it is a safe upper bound.
            token_range = (
                start,
                bisect_left(self._tokens, prefix + b"\xff", start) - start,
            )
            if token_range[1]:
                self._ranges[prefix] = token_range
        return token_range

    def _extend(self, state: WordState, byte: bytes) -> list[Hypothesis]:
        extended = []
        for prefix, mask, count in state:
            start, size = self._range(prefix + byte)
            if size and (
                mask := mask >> (start - self._ranges[prefix][0]) & (1 << size) - 1
            ):
                extended.append((prefix + byte, mask, count))
        return extended

    def step(self, state: WordState, byte: bytes) -> tuple[WordState, int]:
        """Consume one byte of a word and return the next state and the number of tokens emitted."""
        hypotheses = self._extend(state, byte)
        for prefix, mask, count in state:
            if mask & 1 and self._tokens[self._ranges[prefix][0]] == prefix:
                hypotheses += self._extend(
                    ((b"", self._compatible_after(prefix), count + 1),), byte
                )
        emitted = min(count for _, _, count in hypotheses)
        return (
            tuple(
                (prefix, mask, count - emitted) for prefix, mask, count in hypotheses
            ),
            emitted,
        )

    def finish(self, state: WordState) -> int:
        """Return the number of tokens emitted at the end of a possibly empty word."""
        return sum(count + 1 for _, _, count in self._extend(state, b" "))
