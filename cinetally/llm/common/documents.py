"""Native Spark SQL column expressions and joins for documents."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    crc32,
    explode,
    lit,
    make_valid_utf8,
    struct,
    transform,
    translate,
    xxhash64,
)

from cinetally.operators.partitioning import sized_for_join


def whole_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, sanitized by :func:`whole_text`."""
    return documents.select(col("doc_id").cast("bigint"), whole_text().alias("text"))


def document_key() -> Column:
    """Return a join ``key`` that distinguishes documents even with null or duplicate IDs."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias("key")


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select ``key`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return documents.select(document_key(), struct("*").alias("row"))


def is_held_out(folds: int, fold: int) -> Column:
    """Return ``held_out``: true if ``doc_id`` is null or its string's CRC-32 maps to ``fold``."""
    in_fold = crc32(col("doc_id").cast("string")) % folds == fold
    return coalesce(in_fold, lit(True)).alias("held_out")


def ascii_lower(text: Column, blanked: str = "") -> Column:
    """Lowercase only ASCII letters and replace ``blanked`` characters with spaces in one pass."""
    spaces = " " * len(blanked)
    return translate(
        text, string.ascii_uppercase + blanked, string.ascii_lowercase + spaces
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(array(value), func)[0]


def with_excerpts(
    requests: DataFrame, documents: DataFrame, words: Column
) -> DataFrame:
    """Add an ``excerpt`` slice of the document's ``words`` to each ``key, start, length`` request.

    Only requested documents are tokenized, once each. The corpus is shuffled only if the requests
    are too large to broadcast. Duplicate documents produce one output row per copy and request.
    """
    requests_by_key = requests.groupBy("key").agg(
        collect_list(struct("*")).alias("requests")
    )
    request = col("request")
    return (
        documents.select(document_key(), "text")
        .join(sized_for_join(requests_by_key), "key")
        .select("requests", words.alias("words"))
        .select("words", explode("requests").alias("request"))
        .select(
            "request.*",
            F.slice("words", request.start + 1, request.length).alias("excerpt"),
        )
    )
