"""License detection using n-gram diagonal voting, implemented entirely in Spark SQL.

Every word n-gram of every document is hashed and joined to an index of template n-grams. Each hit
votes for its diagonal: its position in the document minus its position in the template. An exact
copy of a template puts all its votes on one diagonal, while inserted or deleted words shift the
remaining votes to a nearby one. Nearby diagonals are merged into spans, and each span with enough
votes is verified word by word against the template.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_max,
    array_min,
    array_remove,
    arrays_overlap,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    get,
    greatest,
    inline,
    lag,
    lit,
    posexplode_outer,
    raise_error,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cinetally.llm.common.documents import (
    ascii_lower,
    document_key,
    bind_once,
    whole_text,
    with_excerpts,
)
from cinetally.llm.licenses.templates import TEMPLATES, LicenseTemplate
from cinetally.operators.partitioning import (
    join_dimension,
    sized_for_join,
    repartition_if_small,
)
from cinetally.storage.scratch import store

GRAM_WORDS = 3
MAX_DRIFT = 8

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_SHORT_GRAM_WORDS = 2


def find_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id, label, base, first_word, last_word, identity`` for each verified span.

    Word positions are zero-based, and ``identity`` is the fraction of template words matched in the
    span. Spans of different templates may overlap. Duplicate rows in ``documents`` count once.
    """
    template_df = _build_template_table(documents.sparkSession, templates)
    hits, _ = _compute_hits_and_word_counts(documents, template_df)
    return _find_matches(documents, template_df, hits).select(
        "key.doc_id", "label", "base", "first_word", "last_word", "identity"
    )


def license_report(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Summarize the license matches for each row of ``documents``.

    The columns are ``doc_id``; ``n_words``; ``n_base``, the number of base matches; ``first_word``
    and ``last_word``, the minimum and maximum start position of those matches (null if none);
    ``base_labels`` and ``labels``, the sorted, comma-separated labels of base matches and of all
    matches; and ``score``, the highest identity or 0.
    A null or empty text has no words and no matches.
    """
    template_df = _build_template_table(documents.sparkSession, templates)
    hits, word_counts = _compute_hits_and_word_counts(documents, template_df)
    base_start = when(col("base"), col("first_word"))
    match_stats = (
        _find_matches(documents, template_df, hits)
        .groupBy("key")
        .agg(
            count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            _join_distinct_labels(when(col("base"), col("label"))).alias("base_labels"),
            _join_distinct_labels(col("label")).alias("labels"),
            F.max("identity").alias("score"),
        )
    )
    return (
        join_dimension(word_counts, match_stats, "key")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
        .select("key.doc_id", "n_words", *match_stats.columns[1:])
    )


def _join_distinct_labels(label: Column) -> Column:
    return array_join(sort_array(collect_set(label)), ",")


def _words(text: Column) -> Column:
    # Splitting on a single character avoids a regular expression, which is several times slower.
    return array_remove(split(ascii_lower(text, blanked=_SEPARATORS), " "), "")


def _find_matches(
    documents: DataFrame, template_df: DataFrame, hits: DataFrame
) -> DataFrame:
    spans = with_excerpts(
        _find_candidate_spans(_count_diagonal_votes(hits), template_df),
        documents,
        _words(whole_text()),
    )
    return _verify_spans(spans.join(template_df, "template")).distinct()


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    template_structs = [
        struct(
            lit(template_id).alias("template"),
            *(lit(value).alias(name) for name, value in template._asdict().items()),
        )
        for template_id, template in enumerate(templates)
    ]
    word_count = size("words")
    gram_words = when(word_count >= GRAM_WORDS, GRAM_WORDS).when(
        word_count == _SHORT_GRAM_WORDS, word_count
    )
    too_short_error = raise_error(
        concat(lit("a template needs two words or more: "), "text")
    )
    return sized_for_join(
        spark.range(1, numPartitions=1)
        .select(inline(array(*template_structs)))
        .withColumns(
            {"words": _words(col("text")), "required": _words(col("required"))}
        )
        .withColumn("excluded", _words(col("excluded")))
        .withColumn("gram_words", gram_words.otherwise(too_short_error))
        .withColumnRenamed("identity", "least_identity")
        .drop("text")
    )


def _extract_ngrams(tokenized_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``position, short_gram, gram``: the bigram and trigram hashes at each of ``words``.

    An n-gram that extends past the end is null, so every text has exactly one row with a null
    ``short_gram``: the row of its last word, or a row with a null position if it has no words.
    """
    exploded_df = tokenized_df.select(
        *passthrough_cols, "words", posexplode_outer("words").alias("position", "word")
    )

    def hash_ngram(n: int) -> Column:
        ngram = [get("words", col("position") + offset) for offset in range(n)]
        return when(ngram[-1].isNotNull(), xxhash64(*ngram))

    ngram_cols = hash_ngram(_SHORT_GRAM_WORDS).alias("short_gram"), hash_ngram(
        GRAM_WORDS
    ).alias("gram")
    return exploded_df.select(*passthrough_cols, "position", *ngram_cols)


def _compute_hits_and_word_counts(
    documents: DataFrame, template_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``key, template, diagonal`` per hit and ``key, n_words`` per row of ``documents``.

    Tokenization dominates the cost, so both results come from a single materialized pass.
    """
    ngram_index = (
        _extract_ngrams(template_df, "template", "gram_words")
        .filter(col("short_gram").isNotNull())
        .selectExpr(
            "short_gram head", "gram wanted", "gram_words", "template", "position place"
        )
    )
    is_hit = expr(
        f"short_gram = head AND (gram_words = {_SHORT_GRAM_WORDS} OR gram = wanted)"
    )
    is_end = col("short_gram").isNull()
    n_words = when(is_end, expr("coalesce(position + 1L, 0)")).alias("n_words")
    words = _words(whole_text())
    corpus = repartition_if_small(documents.select(document_key(), "text")).select(
        "key", words.alias("words")
    )
    hits_and_counts = store(
        _extract_ngrams(corpus, "key")
        .join(sized_for_join(ngram_index), is_hit, "left")
        .filter(col("template").isNotNull() | is_end)
        .select("key", "template", expr("position - place AS diagonal"), n_words)
    )
    hits = hits_and_counts.filter(col("template").isNotNull()).drop("n_words")
    return hits, hits_and_counts.filter(col("n_words").isNotNull()).select(
        "key", "n_words"
    )


def _count_diagonal_votes(hits: DataFrame) -> DataFrame:
    """Count the hits on each diagonal, returning ``key, template, diagonal, votes``."""
    return hits.groupBy("key", "template", "diagonal").agg(count("*").alias("votes"))


def _find_candidate_spans(votes: DataFrame, template_df: DataFrame) -> DataFrame:
    """Merge nearby diagonals into spans and keep those with enough votes.

    Returns ``key, template, diagonals, start, length``.
    """
    word_count = size("words")
    ngram_size = col("gram_words")
    # Each allowed word mismatch can invalidate up to n overlapping n-grams.
    max_missed_ngrams = ngram_size * ceil(word_count * (1 - col("least_identity")))
    thresholds = template_df.select(
        "template",
        word_count.alias("size"),
        when(col("least_identity") < 1, MAX_DRIFT).otherwise(0).alias("drift"),
        (word_count - ngram_size + 1 - max_missed_ngrams).alias("least_votes"),
    )
    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_new_span = col("diagonal") - lag("diagonal").over(diagonal_window) > col("drift")
    start = greatest(F.min("diagonal"), lit(0))
    return (
        votes.join(thresholds, "template")
        .withColumn("is_apart", is_new_span)
        .withColumn("span", count_if("is_apart").over(diagonal_window))
        .groupBy("key", "template", "span")
        .agg(
            collect_list("diagonal").alias("diagonals"),
            start.alias("start"),
            (F.max("diagonal") + F.max("size") - start).alias("length"),
            (F.sum("votes") >= F.max("least_votes")).alias("has_enough"),
        )
        .filter("has_enough")
        .drop("span", "has_enough")
    )


def _verify_spans(spans: DataFrame) -> DataFrame:
    """Keep the spans whose ``excerpt`` matches enough template words along the span's diagonals."""

    def find_word_position(word: Column, template_pos: Column) -> Column:
        positions = transform("diagonals", lambda diagonal: diagonal + template_pos)
        matching_positions = F.filter(
            positions, lambda pos: get("excerpt", pos - col("start")) == word
        )
        return array_min(matching_positions)

    def summarize_match(positions: Column) -> Column:
        matched_words = F.filter(
            "words", lambda _, template_pos: positions[template_pos].isNotNull()
        )
        identity = size(matched_words) / size("words")
        has_required = size(array_except("required", matched_words)) == 0
        first = array_min(positions)
        last = array_max(positions)
        span_words = F.slice("excerpt", first - col("start") + 1, last - first + 1)
        meets_constraints = has_required & ~arrays_overlap("excluded", span_words)
        summary = struct(
            first.cast("bigint").alias("first_word"),
            last.cast("bigint").alias("last_word"),
            identity.alias("identity"),
        )
        return when(
            meets_constraints & (identity >= col("least_identity")), array(summary)
        )

    match_cols = inline(
        bind_once(transform("words", find_word_position), summarize_match)
    )
    return spans.select("key", "template", "label", "base", match_cols)
