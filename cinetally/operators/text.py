"""Word counts and line searches over tables with a ``line`` column."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    spark_partition_id,
    struct,
    transform,
)

from cinetally.functions import tokens
from cinetally.functions.reports import word_count_line
from cinetally.functions.times import parse_log_hour
from cinetally.operators.partitioning import repartition_if_small
from cinetally.operators.ranking import with_row_numbers, top_k_per_group

_SKETCH_MERGE_GROUPS = 256


def count_lines_containing(lines: DataFrame, search_terms: Sequence[str]) -> DataFrame:
    """Count the lines containing each search term in one pass, as ``needle, line_count``."""
    if not search_terms:
        raise ValueError("give at least one search string")
    counts = [
        struct(
            lit(term).alias("needle"),
            count_if(col("line").contains(term)).alias("line_count"),
        )
        for term in dict.fromkeys(search_terms)
    ]
    return lines.agg(array(*counts).alias("counts")).select(inline("counts"))


def split_at_spaces(lines: DataFrame) -> DataFrame:
    """Explode ``line`` into space-separated tokens, as zero-based ``position`` and ``word``."""
    exploded = posexplode(tokens.space_tokens(col("line"))).alias("position", "word")
    return lines.select("*", exploded).drop("line")


def split_into_words(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Explode ``line`` into lower-cased ASCII words, as zero-based ``position`` and ``word``."""
    exploded = posexplode(tokens.word_tokens(col("line"), keep_empty)).alias(
        "position", "word"
    )
    return lines.select("*", exploded).drop("line").withColumn("word", lower("word"))


def count_words(words: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``word_count`` of each ``word``, overall or grouped by ``group_cols``."""
    return words.groupBy(*group_cols, "word").agg(count("*").alias("word_count"))


def build_vocabulary_report(lines: DataFrame) -> DataFrame:
    """Return ``sort_no, word, word_count, report_line`` per word, numbered by ascending count."""
    numbered = with_row_numbers(
        count_words(split_into_words(lines)), ["word_count", "word"]
    )
    return numbered.withColumn("report_line", word_count_line())


def top_words_per_book(
    lines: DataFrame, k: int = 10, num_stop_words: int = 100
) -> DataFrame:
    """Return each book's top ``k`` words, excluding the most frequent words across all books."""
    order_by = [desc("word_count"), "word"]
    counts = count_words(split_into_words(lines, keep_empty=False), "book_id")
    stop_words = (
        counts.groupBy("word")
        .agg(F.sum("word_count").alias("word_count"))
        .orderBy(*order_by)
        .limit(num_stop_words)
        .select("word", lit(True).alias("is_common"))
    )
    # An anti join would be pushed below the aggregation, and the text would be tokenized twice.
    filtered_counts = counts.join(stop_words, "word", "left").filter(
        "is_common IS NULL"
    )
    ranked = top_k_per_group(filtered_counts, "book_id", order_by, k)
    return ranked.select("book_id", "rank", "word", "word_count")


def count_words_by_language(
    documents: DataFrame, pattern: str = tokens.UNICODE_WORD_PATTERN
) -> DataFrame:
    """Return ``lang, word, word_count, doc_count`` for lower-cased ``pattern`` matches in ``text``.

    Each document's words are concatenated with its distinct words. A single aggregation then yields
    both counts, and the shuffle carries one row per word rather than per document and word.
    """
    words = transform(
        tokens.extract_tokens(col("text"), pattern), lambda word: lower(word)
    )
    tokenized = repartition_if_small(documents.select("lang", "text")).select(
        "lang", words.alias("words")
    )
    return (
        tokenized.selectExpr(
            "lang",
            "size(words) AS length",
            "concat(words, array_distinct(words)) AS entries",
        )
        .select("lang", "length", posexplode_outer("entries").alias("position", "word"))
        .groupBy("lang", "word")
        .agg(
            expr("count_if(position < length) AS word_count"),
            expr("count_if(position >= length) AS doc_count"),
        )
        .filter("word_count > 0")
    )


def estimate_frequent_words(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return ``word, est_count, total_words`` for heavy hitters, in memory set by ``min_share``.

    Every word with at least ``min_share`` of all tokens is reported, and none with less than half
    of that. The error of a frequent-items sketch with M counters is at most 3.5 / M of the tokens,
    which is under a fifth of ``min_share`` here. Sketches are merged in two stages, so that no task
    receives one from every input split.
    """
    num_counters = math.ceil(20 / min_share)
    max_results = math.ceil(2 / min_share)
    return (
        split_into_words(lines, keep_empty=False)
        .groupBy(spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(word, {num_counters}) AS sketch"),
            count("*").alias("words"),
        )
        # Group by a constant so that empty input yields no row; combining zero sketches would fail.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("words").alias("total_words"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_results}))", "total_words"
        )
        .toDF("word", "est_count", "total_words")
        .filter(col("est_count") >= 0.75 * min_share * col("total_words"))
    )


def hourly_log_counts(lines: DataFrame) -> DataFrame:
    """Count total, error and warning lines per ``hour_start``, which is null if untimestamped."""
    line = col("line")
    return lines.groupBy(parse_log_hour(line).alias("hour_start")).agg(
        count("*").alias("line_count"),
        count_if(line.contains("ERROR")).alias("error_lines"),
        count_if(line.contains("WARN")).alias("warn_lines"),
    )
