"""Tokenizer file lookup and type detection. File contents are broadcast to executors."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Normalizer and pre-tokenizer settings of a word-level BPE, in the ``tokenizers`` file format.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_WORD_PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
}


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of the file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return Path(directory, name)


def is_word_bpe(config: dict) -> bool:
    """Return whether a ``tokenizers`` config is a lowercasing BPE with an end-of-word suffix."""
    model = config["model"]
    return (
        config["normalizer"] == _WORD_NORMALIZER
        and config["pre_tokenizer"] == _WORD_PRE_TOKENIZER
        and model["type"] == "BPE"
        and bool(model["end_of_word_suffix"])
        and not any(
            map(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"])
        )
        and all(_is_plain_added_token(token) for token in config["added_tokens"])
    )


def _is_plain_added_token(token: dict) -> bool:
    """Return whether an added token is matched verbatim anywhere within a single word."""
    content = token["content"]
    return not (token["normalized"] or token["single_word"]) and content.split() == [
        content
    ]
