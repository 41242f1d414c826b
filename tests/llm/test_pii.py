"""Tests for base PII spans (checked against Python regexes), classifier spans and redaction.

All names, addresses, numbers and keys in this file are synthetic test data.
"""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from cinetally.llm import queries
from cinetally.llm.pii import learning, spans
from cinetally.llm.tables import read_documents
from tests.helpers import collect_tuples
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(x * (1 + i % 2), 10))
        for i, x in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_base_spans(text):
    return [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in BASE_DETECTORS.items()
    ]


def expected_base_row(doc_id, text):
    spans_by_kind = find_base_spans(text)
    return (
        doc_id,
        *map(len, spans_by_kind),
        sha256(",".join(sum(spans_by_kind, [])).encode()).hexdigest(),
    )


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(7)
    parts = (
        "a@b.c _ @ . . - + +1 ( ) 0 25 256 1.2.3.4 é 😀 x 4111111111111111 555".split()
    )
    parts += [" "] * 3
    rows = [
        *make_edge_case_rows(),
        *((n, "".join(rng.choices(parts, k=30))) for n in range(100, 500)),
    ]
    rows += [(None, "😀 a@b.c_d@e.f")] * 2 + [
        (60, "0" * 30 + "1.2.3.4 " + "9" * 30 + ".2.3.4")
    ]
    rows += [
        (61, "1 " * 50_000),
        (62, "a@b" + ".c" * 50_000),
        (63, "é 10.0.0.1 " * 3_000),
    ]
    report = spans.pii_report(documents(spark, rows)).collect()
    assert to_multiset([row[:6] for row in report]) == to_multiset(
        [expected_base_row(*row) for row in rows]
    )
    spans_by_doc = {row.doc_id: set(row.spans.split(",")) for row in report}
    assert all(
        spans_by_doc[n] >= set(sum(find_base_spans(text), []))
        for n, text in rows
        if (n or 0) >= 60
    )


def test_classifier_detects_pii_without_false_positives(spark):
    pii_examples = {
        "name": ("Please ask Dr. {} about it", "Maria Schneider"),
        "secret": ('token = "{}"', "9f8e7d6c5b4a39281706f5e4d3c2b1a0"),
        "phone": ("call {} today", "(212) 555-0147"),
        "ssn": ("my SSN is {}.", "123-45-6789"),
        "iban": ("pay into {} soon", "DE89 3704 0044 0532 0130 00"),
        "address": ("somebody lives at {}, upstairs", "12 Old Mill Road"),
    }
    non_pii_texts = [
        "the General Public License and Esha Esha Esha",
        "commit 9f8e7d6c5b4a39281706f5e4d3c2b1a0",
        "parcel 4111111111111112 of 2024, version 10.300.2.1",
        "the Thomas Hotel",
    ]
    texts = [
        template.format(value) for template, value in pii_examples.values()
    ] + non_pii_texts
    spans_df, model = spans.find_spans(documents(spark, list(enumerate(texts))))
    detected = [
        (row.kind, texts[row.doc_id][row.start : row.end]) for row in spans_df.collect()
    ]
    assert sorted(detected) == sorted(
        (kind, value) for kind, (_, value) in pii_examples.items()
    )
    assert all(0.5 < accuracy < 1 for accuracy in model.accuracies.values())


def test_label_model_recovers_accuracies_without_labels_and_beats_majority_vote():
    rng = np.random.default_rng(3)
    true_accuracies = np.array([0.95, 0.9, 0.65, 0.6, 0.6])
    true_labels = rng.choice([-1, 1], size=(40_000, 1))
    votes = np.where(
        rng.random((40_000, 5)) < true_accuracies, true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < 0.8
    accuracies = learning.estimate_labeler_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert accuracies == pytest.approx(true_accuracies, abs=0.02)

    soft_labels = 1 / (1 + np.prod((1 / accuracies - 1) ** votes, axis=1))
    weights = learning.fit_logistic(
        votes[:20_000], soft_labels[:20_000], np.ones(20_000)
    )
    margins = votes[20_000:] * true_labels[20_000:]
    assert (
        np.mean(margins @ weights > 0)
        > np.mean(np.sign(margins.sum(axis=1)) + 1) / 2 + 0.03
    )


def test_redact_replaces_only_pii_spans(spark):
    cases = [
        (None, "﻿😀 x@y.org﻿ and 10.0.0.1", "﻿😀 <EMAIL>﻿ and <IP>"),
        (70, "+1 (212) 555-0147", "<PHONE>"),
        (71, "see 1.2.3.4@host.org, +49 1.2.3.4.567 ok", "see <EMAIL>, <PHONE> ok"),
    ] * 2
    corpus_df = documents(
        spark, make_edge_case_rows() + [(doc_id, text) for doc_id, text, _ in cases]
    )
    expected_df = documents(
        spark, make_edge_case_rows() + [(doc_id, text) for doc_id, _, text in cases]
    )
    assert to_multiset(spans.redact(corpus_df)) == to_multiset(expected_df)


def test_pii_report_is_empty_for_empty_input(spark):
    assert spans.pii_report(documents(spark, [])).count() == 0


def test_personal_data_query_returns_only_base_spans_and_secrets(spark, medium_dir):
    texts = dict(
        collect_tuples(read_documents(spark, medium_dir).select("doc_id", "text"))
    )
    report = queries.personal_data(spark, medium_dir).collect()
    assert to_multiset([row[:6] for row in report]) == to_multiset(
        [expected_base_row(*row) for row in texts.items()]
    )
    for row in report:
        secret_matches = re.finditer(r'(?<=")[0-9a-fA-F]{40}(?=")', texts[row.doc_id])
        secret_spans = [f"secret:{m.start()}:{m.end()}" for m in secret_matches]
        assert row.spans == ",".join(
            sum(find_base_spans(texts[row.doc_id]), []) + secret_spans
        )
