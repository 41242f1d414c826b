"""Language identification: filter candidate languages by script, then label spans with Viterbi.

Training counts the character n-grams and scripts of each language over all labelled documents.
Each word is scored by the log-likelihood of its n-grams, but only for the languages that use its
script. Viterbi decoding penalizes every language switch, so a loanword keeps the label of its
sentence while a longer foreign passage becomes a separate span.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm.common import words
from cinetally.llm.common.arrays import (
    to_list_array,
    to_struct_array,
    list_sums,
    lengths_to_parent_indices,
)
from cinetally.llm.common.batches import (
    BATCH_BYTES,
    map_text_batches,
    rebatch,
    limit_arrow_batch_size,
)
from cinetally.llm.common.documents import document_key, to_keyed_rows, whole_text
from cinetally.llm.language_id.features import (
    FEATURE_COUNT,
    MAX_NGRAM_LENGTH,
    SCRIPT_COUNT,
    WordFeatures,
    extract_word_features,
)
from cinetally.llm.language_id.viterbi import viterbi_decode
from cinetally.operators.partitioning import sized_for_join, repartition_if_small

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
MIN_SCORE = 0.4

# Caps the model size, which grows by about 0.5 MB per language.
MAX_LANGUAGES = 256

_SMOOTHING = 0.1
_MIN_SCRIPT_FRACTION = 0.02
_EXCLUDED_LOG_PROB = -1e4
_PREDICTION_SCHEMA = (
    "struct<lang: string, score: double, n_letters: bigint,"
    " spans: array<struct<start: bigint, end: bigint, lang: string>>>"
)


class LanguageModel(NamedTuple):
    """Sorted ``languages`` with their log priors, n-gram log-probabilities and script masks."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray
    uses_script: np.ndarray


def train(documents: DataFrame) -> LanguageModel:
    """Train a model on all rows where both ``text`` and ``lang`` are non-null.

    Duplicate rows are counted each time. If no rows qualify, the model has no languages.
    """
    labelled_df = documents.dropna(subset=["text", "lang"]).select(
        "lang", whole_text().alias("text")
    )
    doc_counts = dict(labelled_df.groupBy("lang").count().head(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} language labels")
    languages = sorted(doc_counts)

    with limit_arrow_batch_size(documents.sparkSession):
        feature_counts = (
            repartition_if_small(labelled_df)
            .mapInArrow(_count_features, "lang string, feature int, count double")
            .groupBy("lang", "feature")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
    counts = np.zeros((len(languages), FEATURE_COUNT + SCRIPT_COUNT))
    lang_indices = pc.index_in(feature_counts["lang"], pa.array(languages, pa.string()))
    counts[lang_indices.to_numpy(), feature_counts["feature"].to_numpy()] = (
        feature_counts["count"].to_numpy()
    )
    ngram_counts = counts[:, :FEATURE_COUNT] + _SMOOTHING
    script_counts = counts[:, FEATURE_COUNT:]
    return LanguageModel(
        languages,
        np.log(
            [doc_counts[language] / sum(doc_counts.values()) for language in languages]
        ),
        np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        ),
        script_counts > _MIN_SCRIPT_FRACTION * script_counts.sum(axis=1, keepdims=True),
    )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams and letters per script for each language in a partition.

    Script features are indexed after the n-gram features.
    """
    totals = defaultdict(lambda: np.zeros(FEATURE_COUNT + SCRIPT_COUNT))
    for batch in rebatch(batches):
        for language in batch["lang"].unique():
            tokenized = words.split(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            features = extract_word_features(tokenized.dictionary)
            word_counts = np.bincount(tokenized.codes)
            ngram_counts = np.bincount(
                features.gram_feature, word_counts[features.gram_word], FEATURE_COUNT
            )
            script_counts = np.bincount(
                features.script, word_counts * features.letters, SCRIPT_COUNT
            )
            totals[language.as_py()] += np.concatenate([ngram_counts, script_counts])
    for language, counts in totals.items():
        feature_ids = np.flatnonzero(counts).astype(np.int32)
        labels = pa.repeat(language, len(feature_ids))
        yield pa.record_batch(
            {"lang": labels, "feature": feature_ids, "count": counts[feature_ids]}
        )


def predict(
    spark: SparkSession,
    model: LanguageModel,
    text: Column | str,
    penalty: float = SWITCH_PENALTY,
) -> Column:
    """Return a ``lang, score, n_letters, spans`` struct column, computed from the full text alone.

    ``spans`` are ``start, end, lang`` with offsets in code points, end exclusive. ``lang`` is the
    language assigned to the most letters, with ties broken alphabetically. ``score`` is its
    fraction of the letters times its probability on those letters. A null text or one without
    letters is ``und`` with score 0 and no spans. Letters in a script that no language uses inherit
    the label of their neighbours and add nothing to the score. A model with no languages labels
    everything ``und``.
    """
    broadcast_model = spark.sparkContext.broadcast(tuple(model))
    batch_bytes = BATCH_BYTES // (1 + len(model.languages) // 16)

    def predict_texts(texts: pa.Array) -> pa.Array:
        return _predict_batch(LanguageModel(*broadcast_model.value), penalty, texts)

    return map_text_batches(text, predict_texts, _PREDICTION_SCHEMA, batch_bytes)


def filter_identified(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of ``documents``, unchanged, whose language score is at least ``min_score``.

    A model with no languages rejects only texts without letters.
    """
    prediction = predict(documents.sparkSession, model, "text")
    is_rejected = (
        prediction.score < min_score if model.languages else prediction.n_letters == 0
    )
    with limit_arrow_batch_size(documents.sparkSession):
        rejected_keys = sized_for_join(
            repartition_if_small(documents).filter(is_rejected).select(document_key())
        )
    return (
        to_keyed_rows(documents).join(rejected_keys, "key", "left_anti").select("row.*")
    )


def _score_words(
    model: LanguageModel, features: WordFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's score per language, and whether any language uses the word's script."""
    log_likelihoods = [
        np.bincount(
            features.gram_word, weights[features.gram_feature], len(features.letters)
        )
        for weights in model.weights
    ]
    candidates = model.uses_script.T[features.script] & (features.letters > 0)[:, None]
    is_known = candidates.any(axis=1)
    # Each letter appears in n-grams of every length, so scale down to avoid overcounting it.
    scores = np.where(
        candidates,
        np.column_stack(log_likelihoods) / MAX_NGRAM_LENGTH,
        _EXCLUDED_LOG_PROB,
    )
    return (scores * is_known[:, None]).astype(np.float32), is_known


def _predict_batch(model: LanguageModel, penalty: float, texts: pa.Array) -> pa.Array:
    if not model.languages:
        no_script = np.zeros((1, SCRIPT_COUNT), bool)
        model = LanguageModel(
            [UNDETERMINED], np.zeros(1), np.zeros((1, FEATURE_COUNT)), no_script
        )
    tokenized, starts = words.split_with_offsets(texts)
    features = extract_word_features(tokenized.dictionary)
    word_scores, is_known = _score_words(model, features)
    scores = word_scores[tokenized.codes]
    letter_counts = features.letters[tokenized.codes]
    labels = viterbi_decode(scores, tokenized.lengths, model.prior, penalty)

    text_indices = lengths_to_parent_indices(tokenized.lengths)
    shape = (len(texts), len(model.languages))
    known_letters = letter_counts * is_known[tokenized.codes]
    letters_by_lang = np.bincount(
        text_indices * shape[1] + labels, known_letters, np.prod(shape)
    ).reshape(shape)
    best_lang = np.where(
        letters_by_lang.any(axis=1),
        letters_by_lang.argmax(axis=1),
        model.prior.argmax(),
    )
    logits = (
        list_sums(
            scores * (labels == best_lang[text_indices])[:, None], tokenized.lengths
        )
        + model.prior
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    n_letters = list_sums(letter_counts, tokenized.lengths)
    weighted_letters = letters_by_lang * odds / odds.sum(axis=1, keepdims=True)

    lang_names = pa.array([*model.languages, UNDETERMINED])
    words_with_letters = np.flatnonzero(letter_counts)
    ends = starts + pc.binary_length(tokenized.dictionary).to_numpy()[tokenized.codes]
    span_inputs = (
        values[words_with_letters] for values in (text_indices, labels, starts, ends)
    )
    return to_struct_array(
        lang=lang_names.take(np.where(n_letters > 0, best_lang, len(model.languages))),
        score=weighted_letters[np.arange(len(texts)), best_lang]
        / np.maximum(n_letters, 1),
        n_letters=n_letters,
        spans=_build_language_spans(texts, lang_names, *span_inputs),
    )


def _build_language_spans(
    texts: pa.Array,
    lang_names: pa.Array,
    text_indices: np.ndarray,
    labels: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Merge each text's runs of same-label words into spans, mapping byte offsets to code points."""
    run_keys = text_indices * len(lang_names) + labels
    first_words = np.flatnonzero(np.diff(run_keys, prepend=-1))
    last_words = np.flatnonzero(np.diff(run_keys, append=-1))
    data, offsets = words.to_utf8_buffers(texts)
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    text_start, start, end = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (
            offsets[text_indices[first_words]],
            starts[first_words],
            ends[last_words],
        )
    )
    spans = to_struct_array(
        start=start - text_start,
        end=end - text_start,
        lang=lang_names.take(labels[first_words]),
    )
    return to_list_array(
        spans, np.bincount(text_indices[first_words], minlength=len(texts))
    )
