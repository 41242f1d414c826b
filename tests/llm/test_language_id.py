"""Tests for Viterbi decoding, mixed-language spans and held-out accuracy."""

import random
import unicodedata
import zlib
from itertools import product

import numpy as np
import pytest

from cinetally.llm import queries
from cinetally.llm.language_id import model as language_id
from cinetally.llm.language_id.viterbi import viterbi_decode
from cinetally.llm.tables import read_documents
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_words,
)

# Synthetic languages, two of which share a script.
SYLLABLES_BY_LANGUAGE = {
    "aa": "ta re mi son la",
    "bb": "kük zor bü sch pf",
    "cc": "да не мир сто ли",
}


def generate_passage(language, count, seed=0):
    return " ".join(
        generate_words(
            random.Random(seed), count, SYLLABLES_BY_LANGUAGE[language].split()
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_passage(language, 80, n), language)
        for n, language in enumerate([*SYLLABLES_BY_LANGUAGE] * 9)
    ]
    return language_id.train(
        documents(spark, [*rows, (98, None, "dd"), (99, "unlabelled", None)])
    )


def predict_languages(spark, model, texts):
    df = documents(spark, list(enumerate(texts)))
    predictions_df = df.select("doc_id", language_id.predict(spark, model, "text"))
    return [prediction for _, prediction in sorted(collect_tuples(predictions_df))]


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(4)
    lengths = np.array([3, 0, 7, 1, 7, 5, 0])
    prior = rng.normal(size=3)
    scores = 2 * rng.normal(size=(lengths.sum(), 3))
    labels = viterbi_decode(scores, lengths, prior, 1.5)
    offsets = np.cumsum(lengths)[:-1]
    for doc_scores, doc_labels in zip(
        np.split(scores, offsets), np.split(labels, offsets)
    ):
        if len(doc_scores):
            paths = np.array(list(product(range(3), repeat=len(doc_scores))))
            path_scores = prior[paths[:, 0]] + doc_scores[
                np.arange(len(doc_scores)), paths
            ].sum(axis=1)
            path_scores -= 1.5 * np.count_nonzero(np.diff(paths), axis=1)
            assert doc_labels.tolist() == paths[path_scores.argmax()].tolist()


def test_foreign_passage_starts_a_span_but_loanword_does_not(spark, model):
    first = generate_passage("bb", 30)
    second = generate_passage("aa", 12)
    third = generate_passage("cc", 1)
    text = f"😀 {first}\n{second} {third} 12"
    mixed, with_loanword = predict_languages(
        spark, model, [text, f"{first} la {first}"]
    )
    assert mixed.lang == "bb" and 0.5 < mixed.score < 0.9
    assert [(text[start:end], lang) for start, end, lang in mixed.spans] == [
        (first, "bb"),
        (second, "aa"),
        (third, "cc"),
    ]
    assert (len(with_loanword.spans), with_loanword.score) == (1, pytest.approx(1))


def test_script_restricts_candidate_languages(spark, model):
    unseen_letters, unknown_script = predict_languages(
        spark, model, ["щюя", "ελληνικά"]
    )
    assert (unseen_letters.lang, unseen_letters.score) == ("cc", 1)
    assert unknown_script.lang in SYLLABLES_BY_LANGUAGE and unknown_script.score == 0


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [text for _, text in make_edge_case_rows()] + [
        "12 + 3 = 15",
        "́ 😀",
        "ª",
        "x" * 200_000,
    ]
    for text, prediction in zip(
        texts, predict_languages(spark, model, texts), strict=True
    ):
        n_letters = sum(
            unicodedata.category(character)[0] == "L" for character in text or ""
        )
        assert prediction.n_letters == n_letters and 0 <= prediction.score <= bool(
            n_letters
        )
        assert prediction.lang in (SYLLABLES_BY_LANGUAGE if n_letters else ["und"])


def test_filter_keeps_identified_rows_with_all_columns(spark, model):
    identified_rows = [(None, generate_passage("aa", 9))] * 2 + [
        (1, generate_passage("cc", 9))
    ]
    corpus_df = documents(
        spark, [*identified_rows, (2, None), (3, "42"), (4, "ελληνικά")]
    )
    assert to_multiset(language_id.filter_identified(corpus_df, model)) == to_multiset(
        documents(spark, identified_rows)
    )
    assert language_id.filter_identified(documents(spark, []), model).count() == 0


def test_empty_model_predicts_undetermined(spark):
    empty_model = language_id.train(documents(spark, []))
    assert [
        tuple(prediction)
        for prediction in predict_languages(spark, empty_model, ["one", None])
    ] == [
        ("und", 0, 3, [(0, 3, "und")]),
        ("und", 0, 0, []),
    ]


def test_held_out_documents_are_identified(spark, medium_dir):
    true_labels = dict(
        collect_tuples(read_documents(spark, medium_dir).select("doc_id", "lang"))
    )
    result = queries.languages(spark, medium_dir).collect()
    assert len(result) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in result
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out]
        )
        > 0.99
    )
