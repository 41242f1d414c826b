"""Small synthetic corpora and shared helpers for the tests."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from tests.helpers import create_df, collect_tuples

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"

# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMNS = (
    "key row words word position seed item item_id start length end span spans kind label score"
    " owner bucket node sketch ids part offset value template n_tokens kept component_id found"
).split()


def generate_words(rng, count, syllables="ta re mi son la ber und qui on el".split()):
    """Generate ``count`` random words from the given syllables."""
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def make_edge_case_rows():
    """Return ``(doc_id, text)`` rows with nulls, duplicates, extreme ids and edge-case texts."""
    rng = random.Random(5)
    texts = [
        None,
        "",
        " ",
        " \t\n\x0b\x0c\r ",
        "one",
        "Two  Words ",
        "  it's they're we'LL I'd 'r 'l 'v '' !'s don't'",
        "é é İstanbul ΟΔΟΣ K ẞ ﬁ ǅ",
        "no break wide\u0085next\x1cfile​zero﻿mark\x00nul",
        "日本語のテキスト 한국어 😀👩‍👩‍👧 𝒜 ١٢٣ ½ 12345",
        "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <s> </s> <unk> <0x41> </w>",
        "▁ marked▁word ▁▁ " + " " * 40 + "end   ",
        "a" * 3_001 + " b" + "a" * 3_000 + "!" * 999,
        " ".join(generate_words(rng, 60_000)),
    ]
    return [
        *enumerate(texts),
        (4, "one"),
        (4, "another text under the same id"),
        (None, "no id"),
        (None, "no id"),
        (None, None),
        (-(2**62), "lowest id"),
        (2**63 - 1, "highest id"),
    ]


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame with extra columns that expose column name collisions."""
    df = create_df(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def to_multiset(rows):
    """Return the rows of a DataFrame or list as a multiset, converting list values to tuples."""
    row_list = rows if isinstance(rows, list) else collect_tuples(rows)
    return Counter(
        tuple(tuple(x) if isinstance(x, list) else x for x in row) for row in row_list
    )


def split_lowercase_words(text):
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return (text or "").encode().lower().split()


def get_shingles(text, size):
    """Return the distinct ``size``-word shingles; a shorter non-empty text is a single shingle."""
    words = split_lowercase_words(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }
