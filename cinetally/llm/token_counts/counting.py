"""Count tokens by composing per-chunk state maps with a parallel prefix scan.

Each text is split into fixed-size chunks, regardless of word or character boundaries. A chunk's
*state map* gives, for each possible entry state of the transducer, the exit state and the number of
tokens emitted. All chunks in a batch are processed in parallel, and their maps are composed in a
logarithmic number of steps (Ladner and Fischer, "Parallel prefix computation", 1980). As a result,
one very long text is counted as fast as many short ones.
"""

from __future__ import annotations

import json
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from cinetally.llm.common.arrays import lengths_to_offsets
from cinetally.llm.common.batches import WorkerSingleton, map_text_batches
from cinetally.llm.common.documents import select_texts
from cinetally.llm.common.tokenizer_files import is_word_bpe
from cinetally.llm.token_counts.transducer import START, CountingTransducer
from cinetally.operators.partitioning import repartition_if_small

CHUNK_BYTES = 128
TOKEN_LIMIT = 2048


def token_count(
    spark: SparkSession, text: Column | str, tokenizer_path: str | Path
) -> Column:
    """Return a column with the ``tokenizers`` library's token count for each text, or 0 for null.

    No special tokens are added, and a special token in the text counts as one token. Raises
    ``ValueError`` if the file at ``tokenizer_path`` is not a word-level BPE tokenizer.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if not is_word_bpe(json.loads(tokenizer_json)):
        raise ValueError(f"{tokenizer_path} is not a word-level BPE")
    transducer = WorkerSingleton(spark, CountingTransducer, tokenizer_json)
    return map_text_batches(
        text,
        lambda texts: pa.array(count_batch_tokens(transducer.get(), texts)),
        "bigint",
    )


def count_tokens(
    documents: DataFrame, tokenizer_path: str | Path, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``documents``.

    A null or empty text has 0 bytes and 0 tokens. Duplicate rows and null ids are kept.
    """
    counts_df = repartition_if_small(select_texts(documents)).select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        token_count(documents.sparkSession, "text", tokenizer_path).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


class _StateMaps(NamedTuple):
    """Flattened state maps, holding the token count and successor index of each entry.

    Entry i is chunk i entered in the start state. The last entry is a sentinel that emits no tokens
    and is its own successor.
    """

    counts: np.ndarray
    successors: np.ndarray


def count_batch_tokens(
    transducer: CountingTransducer, texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> np.ndarray:
    """Return the token count of each text in a batch."""
    transducer.trim()
    encoded_texts = [transducer.prepare(text) for text in texts.to_pylist()]
    # Pad each text with at least one space to terminate its last word.
    chunk_counts = [len(data) // chunk_bytes + 1 for data in encoded_texts]
    padded = b"".join(
        data.ljust(count * chunk_bytes)
        for data, count in zip(encoded_texts, chunk_counts)
    )
    chunks = np.frombuffer(padded, np.uint8).reshape(-1, chunk_bytes)
    offsets = lengths_to_offsets(chunk_counts)
    is_last = np.zeros(len(chunks), bool)
    is_last[offsets[1:] - 1] = True
    return _compose_state_maps(
        _build_state_maps(transducer, chunks, is_last), max(chunk_counts)
    )[offsets[:-1]]


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, is_last: np.ndarray
) -> _StateMaps:
    """Run each chunk from the start state and from every exit state of the previous chunk.

    The transducer resynchronizes within a word, so two iterations almost always find all of them.
    """
    # Each entry is keyed by state * number of chunks + chunk index.
    frontier = np.arange(len(chunks)) + START * len(chunks)
    seen = set(frontier.tolist())
    keys, counts, next_keys = [], [], []
    while len(frontier):
        states, chunk_indices = np.divmod(frontier, len(chunks))
        exit_states, emitted = transducer.run(states, chunks[chunk_indices])
        reached = np.where(
            is_last[chunk_indices],
            -1,
            exit_states.astype(np.int64) * len(chunks) + chunk_indices + 1,
        )
        keys.append(frontier)
        counts.append(emitted)
        next_keys.append(reached)
        frontier = np.fromiter(set(reached[reached >= 0].tolist()) - seen, np.int64)
        seen.update(frontier.tolist())

    keys = np.concatenate([*keys, [-1]])
    order = np.argsort(keys)
    successors = order[
        np.searchsorted(keys, np.concatenate([*next_keys, [-1]]), sorter=order)
    ]
    return _StateMaps(np.concatenate([*counts, [0]]).astype(np.int64), successors)


def _compose_state_maps(state_maps: _StateMaps, max_chunks: int) -> np.ndarray:
    """Return the token count from each entry to the end of its text, using pointer jumping."""
    counts, successors = state_maps
    for _ in range((max_chunks - 1).bit_length()):
        counts = counts + counts[successors]
        successors = successors[successors]
    return counts
