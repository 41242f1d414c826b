"""Queries over books, logs and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.jobs import text as jobs
from cinetally.operators import text
from cinetally.sources.tables import read_table, table_path


def _tokens(separator: str, word: str) -> str:
    stripped = f"regexp_replace(line, '({separator})+$', '')"
    return f"""(
    SELECT line_no, book_id, position, {word} AS word FROM (
        SELECT line_no, book_id, (generate_subscripts(tokens, 1) - 1)::INTEGER AS position,
               unnest(tokens) AS token
        FROM (SELECT *, regexp_split_to_array({stripped}, '{separator}') AS tokens
              FROM book_lines WHERE line = '' OR {stripped} <> '')))"""


_SPACE_TOKENS = _tokens(" ", "token")
_WORDS = _tokens(r"\W+", "lower(token)")


def count_lines_containing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the log lines containing "a" and, separately, those containing "e"."""
    return jobs.count_lines_containing(
        spark, table_path(sf_dir, "log_lines"), ("a", "e")
    )


COUNT_LINES_CONTAINING_SQL = """
SELECT needle, (SELECT count(*) FROM log_lines WHERE contains(line, needle)) AS line_count
FROM (VALUES ('a'), ('e')) AS needles(needle)"""


def tokenize_spaces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split book lines on spaces, returning each token with its line number and position."""
    return text.split_at_spaces(read_table(spark, sf_dir, "book_lines"))


TOKENIZE_SPACES_SQL = f"SELECT * FROM {_SPACE_TOKENS}"


def tokenize_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split book lines into lowercase words, returning each with its line number and position."""
    return text.split_into_words(read_table(spark, sf_dir, "book_lines"))


TOKENIZE_WORDS_SQL = f"SELECT * FROM {_WORDS}"


def word_count_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the occurrences of each space-separated token in the books."""
    return jobs.word_count_raw(spark, table_path(sf_dir, "book_lines"))


WORD_COUNT_RAW_SQL = (
    f"SELECT word, count(*) AS word_count FROM {_SPACE_TOKENS} GROUP BY word"
)


def word_count_normalized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the occurrences of each word in the books, ignoring case and punctuation."""
    return jobs.word_count_normalized(spark, table_path(sf_dir, "book_lines"))


WORD_COUNT_NORMALIZED_SQL = (
    f"SELECT word, count(*) AS word_count FROM {_WORDS} GROUP BY word"
)


def word_count_sorted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a numbered report of all words in the books, sorted by ascending frequency."""
    return jobs.word_count_sorted(spark, table_path(sf_dir, "book_lines"))


WORD_COUNT_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY word_count, word) AS sort_no, word, word_count,
       word || ': ' || word_count AS report_line
FROM ({WORD_COUNT_NORMALIZED_SQL})"""


def top_words_per_book(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 words per book, excluding the 100 most frequent across all books."""
    return text.top_words_per_book(read_table(spark, sf_dir, "book_lines"))


TOP_WORDS_PER_BOOK_SQL = f"""
WITH words AS (SELECT * FROM {_WORDS} WHERE word <> ''),
commonest AS (SELECT word FROM words GROUP BY word ORDER BY count(*) DESC, word LIMIT 100)
SELECT book_id,
       row_number() OVER (PARTITION BY book_id ORDER BY count(*) DESC, word)::INTEGER AS rank,
       word, count(*) AS word_count
FROM words ANTI JOIN commonest USING (word)
GROUP BY book_id, word QUALIFY rank <= 10"""


def word_count_unicode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count occurrences and documents per language and word, using Unicode-aware tokenization."""
    return text.count_words_by_language(read_table(spark, sf_dir, "documents"))


# DuckDB lowercases one character at a time, so the two Unicode special casing rules (dotted
# capital I and final sigma) are applied explicitly.
WORD_COUNT_UNICODE_SQL = r"""
SELECT lang,
       lower(regexp_replace(replace(token, 'İ', 'i' || chr(775)), '(\pL)Σ$', '\1ς')) AS word,
       count(*) AS word_count, count(DISTINCT doc_id) AS doc_count
FROM (SELECT doc_id, lang, unnest(regexp_extract_all(text, '[\pL\pM\p{Nd}_]+')) AS token
      FROM documents)
GROUP BY ALL"""


def approx_frequent_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the words that make up at least 0.2% of the books, without a full word count."""
    return text.estimate_frequent_words(
        read_table(spark, sf_dir, "book_lines"), min_share=0.002
    )
