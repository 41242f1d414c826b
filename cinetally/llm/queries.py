"""Queries that run each corpus operator with production settings on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cinetally.llm.common.documents import is_held_out
from cinetally.llm.common.tokenizer_files import resolve_tokenizer_path
from cinetally.llm.decontamination import contamination_report
from cinetally.llm.language_id import model as language_id
from cinetally.llm.language_model import training
from cinetally.llm.licenses.scan import license_report
from cinetally.llm.near_duplicates import grouping
from cinetally.llm.pieces import SentencePieceCodec
from cinetally.llm.pii.spans import pii_report
from cinetally.llm.shards.store import write_shards
from cinetally.llm.tables import (
    SENTENCEPIECE_MODEL_FILE,
    WORD_TOKENIZER_FILE,
    read_benchmark,
    read_documents,
)
from cinetally.llm.token_counts.counting import count_tokens
from cinetally.storage.scratch import new_scratch_path

END_ID = 2


def token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as wavelet-matrix shards, then read back and checksum each document."""
    documents = read_documents(spark, sf_dir)
    output_dir = new_scratch_path(spark, "token-shards")
    store = write_shards(
        documents, output_dir, resolve_tokenizer_path(WORD_TOKENIZER_FILE), END_ID
    )
    return store.documents(as_bytes=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, and hash both results."""
    codec = SentencePieceCodec(spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    encoded = codec.encode(
        read_documents(spark, sf_dir), as_bytes=True, with_decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licenses that each document mentions or quotes."""
    return license_report(read_documents(spark, sf_dir))


BASE_LICENSE_NAMES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
runs AS (
    SELECT row_no, generate_subscripts(words, 1) - 1 AS position,
           unnest(words) AS first, unnest(words[2:]) AS second, unnest(words[3:]) AS third
    FROM split),
places AS (
    SELECT row_no, position,
           CASE WHEN first IN ('mit', 'apache') AND second = 'license' THEN first
                WHEN first = 'general' AND second = 'public' AND third = 'license' THEN 'gpl'
           END AS label
    FROM runs WHERE label IS NOT NULL)
SELECT any_value(doc_id) AS doc_id, any_value(len(words)) AS n_words, count(position) AS n_base,
       min(position) AS first_word, max(position) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (row_no) GROUP BY row_no
"""


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict document and span languages with a model trained on 75% of the corpus."""
    documents = read_documents(spark, sf_dir)
    held_out = is_held_out(folds=4, fold=2)
    prediction = language_id.predict(
        spark, language_id.train(documents.filter(~held_out)), "text"
    )
    spans_sql = "array_join(transform(found.spans, s -> concat_ws(':', s.lang, s.start, s.end)), ',')"
    return documents.select("doc_id", held_out, prediction.alias("found")).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        f"{spans_sql} AS spans",
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those over a 2,048-token context window."""
    return count_tokens(
        read_documents(spark, sf_dir), resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the PII spans in each document."""
    return pii_report(read_documents(spark, sf_dir))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    settings = grouping.DedupSettings(shingle_words=4)
    return grouping.find_duplicate_groups(read_documents(spark, sf_dir), settings)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether and where each document overlaps a benchmark item."""
    return contamination_report(
        read_documents(spark, sf_dir), read_benchmark(spark, sf_dir)
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a language model trained on 90% of the corpus."""
    documents = read_documents(spark, sf_dir)
    held_out = is_held_out(folds=10, fold=0)
    model = training.fit(documents.filter(~held_out))
    train_tokens = lit(model.summary.tokens).cast("bigint").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
