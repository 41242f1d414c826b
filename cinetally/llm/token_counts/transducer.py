"""A complete word-level BPE tokenizer as a single deterministic transducer over UTF-8 bytes.

The transducer is the product of three state machines: UTF-8 decoding with lowercasing, the
pre-tokenizer pattern that splits words, and the BPE merges. Each transition carries the number of
tokens it emits. The full product has millions of states, so transitions are compiled on first use,
as in a lazy DFA regex engine. After that, each transition is a single table lookup.
"""

from __future__ import annotations

import json
import re
import unicodedata
from codecs import utf_8_decode
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer, normalizers

from cinetally.llm.token_counts.merges import MergeTransducer, WordState

START = 0

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# A table entry packs the next state above this many count bits; 0 means "not yet compiled".
_COUNT_BITS = 9
_COUNT_MASK = 2**_COUNT_BITS - 1
_REMEMBERED_STATES = 2**17
_LEAST_LANES = 24


class _State(NamedTuple):
    """Incomplete UTF-8 bytes, a buffered contraction prefix, and the current word's kind and state."""

    partial: bytes
    held: str
    kind: int
    word: WordState


class CountingTransducer:
    """Transducer compiled from the JSON of a ``tokenizers`` file. States are small integer ids."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self._merges = MergeTransducer(config["model"])
        # Use the library for casing and character classes; its Unicode tables differ from Python's.
        empty_model = config["model"] | {"vocab": {}, "merges": []}
        self._library = Tokenizer.from_str(json.dumps(config | {"model": empty_model}))
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        self._characters: dict[str, list[tuple[str, int]]] = {}
        self._forget()

    def prepare(self, text: str) -> bytes:
        """Replace special tokens with a one-token placeholder, normalize to NFC and encode as UTF-8."""
        text = self._added.sub(" 0 ", text)
        if not unicodedata.is_normalized("NFC", text):
            text = normalizers.NFC().normalize_str(text)
        return text.encode()

    def trim(self) -> None:
        """Clear the transition cache if it is too large, invalidating all ids but :data:`START`."""
        if len(self._states) > _REMEMBERED_STATES:
            self._forget()

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of bytes from its entry state and return the exit states and token counts."""
        if len(states) < _LEAST_LANES:
            exit_states, counts = np.array(
                list(map(self._run_one, states.tolist(), chunks.tolist()))
            ).T
            return exit_states, counts
        states, counts = states.astype(np.uint32), np.zeros(len(states), np.uint32)
        for column in np.ascontiguousarray(chunks.T):
            table_indices = states << 8 | column
            entries = self._table.take(table_indices)
            if not entries.all():
                for table_index in set(table_indices[entries == 0].tolist()):
                    self._compile(table_index)
                entries = self._table.take(table_indices)
            states = entries >> _COUNT_BITS
            counts += entries & _COUNT_MASK
        return states, counts - chunks.shape[1]

    def _run_one(self, state: int, chunk: list[int]) -> tuple[int, int]:
        count = -len(chunk)
        for byte in chunk:
            entry = self._table.item(state << 8 | byte) or self._compile(
                state << 8 | byte
            )
            state = entry >> _COUNT_BITS
            count = count + (entry & _COUNT_MASK)
        return state, count

    def _forget(self) -> None:
        self._states = [_State(b"", "", _SPACE, self._merges.start)]
        self._numbers = {self._states[START]: START}
        self._table = np.zeros(256, np.uint32)

    def _compile(self, table_index: int) -> int:
        state, emitted = self._read_byte(
            self._states[table_index >> 8], table_index & 0xFF
        )
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id << 8 == len(self._table):
                self._table = np.pad(self._table, (0, len(self._table)))
        self._table[table_index] = entry = state_id << _COUNT_BITS | emitted + 1
        return entry

    def _read_byte(self, state: _State, byte: int) -> tuple[_State, int]:
        # Invalid UTF-8 occurs only when a chunk runs speculatively from an impossible entry state.
        pending = state.partial + bytes([byte])
        character, consumed = utf_8_decode(pending, "ignore")
        state = state._replace(partial=pending[consumed:])
        total = 0
        for normalized, kind in self._lowered(character):
            state, emitted = self._read_character(state, normalized, kind)
            total += emitted
        return state, total

    def _lowered(self, character: str) -> list[tuple[str, int]]:
        """Normalize a character and return each resulting character with its character class."""
        if character not in self._characters:
            normalized = self._library.normalizer.normalize_str(character)
            self._characters[character] = [
                (char, self._kind(char)) for char in normalized
            ]
        return self._characters[character]

    def _kind(self, character: str) -> int:
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        if not pre_tokenize(character):
            return _SPACE
        return {1: _LETTER, 2: _OTHER, 3: _NUMBER}[
            len(pre_tokenize(f"a{character}{character}"))
        ]

    def _read_character(
        self, state: _State, character: str, kind: int
    ) -> tuple[_State, int]:
        buffered = state.held + character
        if (state.held or state.kind != _OTHER) and any(
            c.startswith(buffered) for c in _CONTRACTIONS
        ):
            state, emitted = self._append(state, "", _SPACE)
            if buffered not in _CONTRACTIONS:
                return state._replace(held=buffered), emitted
            state, contraction_tokens = self._append(
                state._replace(held=""), buffered, _NUMBER
            )
            return state, emitted + contraction_tokens
        if not state.held:
            return self._append(state, character, kind)

        # Not a contraction: treat the apostrophe as punctuation and reprocess the rest.
        state, total = self._append(state._replace(held=""), buffered[0], _OTHER)
        for char in buffered[1:]:
            state, emitted = self._read_character(state, char, self._kind(char))
            total += emitted
        return state, total

    def _append(self, state: _State, characters: str, kind: int) -> tuple[_State, int]:
        """Extend the current word, or start a new one if ``kind`` changes.

        Each numeric character forms a word of its own.
        """
        merges = self._merges
        word_state = state.word
        total = 0
        if kind != state.kind:
            word_state, total = merges.start, merges.finish(word_state)
        if kind != _SPACE:
            for byte in characters.encode():
                word_state, emitted = merges.step(word_state, bytes([byte]))
                total += emitted
        if kind == _NUMBER:
            word_state, total, kind = (
                merges.start,
                total + merges.finish(word_state),
                _SPACE,
            )
        return state._replace(kind=kind, word=word_state), total
