"""Test the license scan against a naive phrase search and on reworded notices."""

import random
import re
from unittest import mock

import pytest
from pyspark.sql.functions import udf

from cinetally.llm import queries
from cinetally.llm.licenses import scan
from cinetally.llm.licenses.scan import find_licenses, license_report
from cinetally.llm.licenses.templates import (
    NOTICE_TEMPLATES,
    TEMPLATES,
    LicenseTemplate,
)
from tests.helpers import (
    assert_same_table,
    get_final_plan,
    create_df,
    run_sql,
    collect_tuples,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_words,
)

LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def expected_license_row(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (i, label)
        for phrase, label in LICENSE_PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts or [None]),
        max(starts or [None]),
        labels,
    )


def test_base_license_names_match_naive_search(spark):
    rng = random.Random(3)
    vocabulary = "MIT mit MİT License license licenseé Apache general PUBLIC x".split()
    random_texts = [
        "".join(
            word + rng.choice(" \n_-.")
            for word in rng.choices(vocabulary, k=rng.randint(1, 90))
        )
        for _ in range(150)
    ]
    duplicate_rows = [(None, "General Public License, MIT License MIT license")] * 2
    rows = [
        *make_edge_case_rows(),
        *enumerate(random_texts, 100),
        *duplicate_rows,
        (7, "mit license " * 5_000),
    ]
    report = license_report(documents(spark, rows)).collect()
    assert to_multiset([row[:6] for row in report]) == to_multiset(
        [expected_license_row(*row) for row in rows]
    )
    assert all(
        (row.labels, row.score) == (row.base_labels, row.n_base > 0) for row in report
    )


def test_splits_words_on_every_ascii_separator_without_regex(spark):
    rows = [(code, "{0}MIT{0}{0}License{0}".format(chr(code))) for code in range(256)]
    rows += [
        (None, None),
        (None, None),
        (1, ""),
        (1, "?!"),
        (1, "mit"),
        (1, "general public"),
    ]
    report_df = license_report(documents(spark, rows))
    assert to_multiset([row[:6] for row in report_df.collect()]) == to_multiset(
        [expected_license_row(*row) for row in rows]
    )
    assert "regexp" not in get_final_plan(report_df)


def test_invalid_utf8_bytes_are_treated_as_letters(spark):
    # These synthetic texts are deliberately invalid UTF-8.
    rows = [(1, b"\xff MIT License \xe2\x82"), (2, b"MIT\xc3 License")]
    df = create_df(spark, rows, "doc_id bigint, raw binary").selectExpr(
        "doc_id", "string(raw) text"
    )
    report_df = license_report(df).select("doc_id", "n_words", "first_word", "labels")
    assert sorted(collect_tuples(report_df)) == [(1, 4, 1, "mit"), (2, 2, None, "")]


def test_text_without_matches_is_scanned_only_once(spark):
    scan_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_scans(text):
        scan_count.add(text == "nothing to find")
        return text

    df = documents(spark, [(1, "nothing to find"), (2, "MIT License")])
    with mock.patch.object(scan, "whole_text", lambda: count_scans("text")):
        report_df = license_report(df).select("doc_id", "n_words", "labels")
    assert sorted(collect_tuples(report_df)) == [(1, 3, ""), (2, 2, "mit")]
    assert scan_count.value == 1


def test_notice_matching_tolerates_insertions_deletions_and_substitutions(spark):
    words = next(
        notice for notice in NOTICE_TEMPLATES if notice.label == "mit"
    ).text.split()
    reworded = [
        *words[:6],
        "and",
        "for",
        "ever",
        *words[6:13],
        *words[14:20],
        "data",
        *words[21:],
    ]
    filler = generate_words(random.Random(4), 30)
    rows = [
        (1, " ".join(filler + words + filler)),
        (2, " ".join(filler + reworded)),
        (3, " ".join(words[2:])),
        (4, " ".join(words[:14] + filler + words[14:])),
        (5, " ".join(reversed(words))),
    ]
    n_words = len(words)
    assert sorted(collect_tuples(find_licenses(documents(spark, rows)))) == [
        (1, "mit", False, 30, 29 + n_words, 1.0),
        (2, "mit", False, 30, 31 + n_words, (n_words - 2) / n_words),
        (3, "mit", False, 0, n_words - 3, (n_words - 2) / n_words),
    ]


def test_license_excerpt_gets_only_its_own_label(spark):
    warranty = (
        'The software is provided "as is", without warranty of any kind, express or implied,'
        " including but not limited to the warranties of merchantability, fitness for a particular"
        " purpose and noninfringement. In no event shall the {} be liable for any claim, damages"
        " or other liability, whether in an action of contract, tort or otherwise, arising from,"
        " out of or in connection with the software or the use or other dealings in the software"
    )
    excerpts = [
        ("mit", warranty.format("authors or copyright holders").upper()),
        ("mit", warranty.format("members of the project")),
        ("unlicense", warranty.format("authors") + ". Copyright is waived."),
        (
            "mit",
            "The above copyright notice and this permission notice shall be included in all"
            " copies or substantial portions of the Software",
        ),
        (
            "bsd",
            "Redistributions of source code must retain the above copyright notice, this list of"
            " conditions and the following disclaimer",
        ),
        (
            "isc",
            "provided that the above copyright notice and this permission notice appear in all"
            " copies",
        ),
        (
            "zlib",
            "Altered source versions must be plainly marked as such, and must not be"
            " misrepresented as being the original software",
        ),
        (
            "unlicense",
            "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this"
            " software, either in source code form or as a compiled binary, for any purpose,"
            " commercial or non-commercial, and by any means",
        ),
    ]
    excerpts += [
        (template.label, template.text)
        for template in TEMPLATES
        if template.identity < 1
    ]
    filler = " ".join(generate_words(random.Random(5), 30))
    rows = [
        (doc_id, f"{filler} {text} {filler}")
        for doc_id, (_, text) in enumerate(excerpts)
    ]
    report_df = license_report(documents(spark, rows)).select(
        "doc_id", "labels", "score"
    )
    assert sorted(collect_tuples(report_df)) == [
        (doc_id, label, 1.0) for doc_id, (label, _) in enumerate(excerpts)
    ]


def test_labels_include_base_and_additional_license_names(spark):
    rows = [
        (1, "Licensed under CC BY-NC 4.0. All rights reserved."),
        (2, "GNU Lesser General Public License"),
        (3, "This is free and cheerful software released into the public domain"),
    ]
    report_df = license_report(documents(spark, rows)).select(
        "doc_id", "base_labels", "labels"
    )
    assert sorted(collect_tuples(report_df)) == [
        (1, "", "all-rights-reserved,cc-by-nc"),
        (2, "gpl", "gpl,lgpl"),
        (3, "", ""),
    ]


def test_rejects_single_word_template(spark):
    with pytest.raises(Exception, match="two words or more"):
        find_licenses(documents(spark, []), [LicenseTemplate("x", "free")])


def test_empty_input_returns_empty_report(spark):
    assert license_report(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, queries.BASE_LICENSE_NAMES_SQL)
    result_df = queries.license_scan(spark, medium_dir).select(expected.column_names)
    assert_same_table(result_df.toArrow(), expected)
