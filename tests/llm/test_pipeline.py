"""Tests for each corpus pipeline stage, including edge-case rows. All PII here is synthetic."""

import random

import pytest
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cinetally.llm.common.tokenizer_files import resolve_tokenizer_path
from cinetally.llm.tables import SENTENCEPIECE_MODEL_FILE
from cinetally.storage.scratch import store
from tests.helpers import create_df
from tests.llm.corpora import to_multiset, documents, generate_words


@pytest.fixture
def folder(spark, tmp_path):
    """Write a single-item benchmark table and return the data directory and the item's text."""
    benchmark_text = " ".join(generate_words(random.Random(0), 20))
    benchmark_df = create_df(
        spark, [(1, benchmark_text)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), benchmark_text


def test_each_stage_changes_only_its_target_rows(spark, folder):
    data_dir, benchmark_text = folder
    rng = random.Random(1)
    first, second, third, long_text = (
        " ".join(generate_words(rng, n)) for n in (200, 60, 60, 40_000)
    )
    clean_rows = [(1, first, "aa"), (None, second, None), (3, long_text, "aa")]
    pii_row, redacted_row = (
        (4, f"{third} {value} la", "aa") for value in ("mi@son.org", "<EMAIL>")
    )
    contaminated_rows = [(5, f"ta re {benchmark_text} mi", "aa")]
    duplicate_rows = [
        (1, first, "aa"),
        (6, first.upper(), "aa"),
        (7, first + " la", "aa"),
    ]
    low_quality_rows = [(8, None, "aa"), (9, "", None), (10, "12 34", "aa")]

    def create_docs_df(rows):
        return documents(spark, rows).withColumn(
            "n_chars", length("text").cast("bigint")
        )

    docs_df = create_docs_df(
        [*clean_rows, pii_row, *contaminated_rows, *duplicate_rows, *low_quality_rows]
    )
    remaining_by_stage = [
        [pii_row, *contaminated_rows, *duplicate_rows],
        [pii_row, *contaminated_rows],
        [pii_row],
        [redacted_row],
    ]
    for (_, stage), remaining_rows in zip(
        corpus_pipeline.PIPELINE_STAGES, remaining_by_stage
    ):
        docs_df = store(stage(spark, docs_df, data_dir))
        expected_df = create_docs_df(clean_rows + remaining_rows)
        assert docs_df.dtypes == expected_df.dtypes
        assert to_multiset(docs_df) == to_multiset(expected_df)

    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    )
    rows = [
        (doc_id, [1, *tokenizer.encode(text), 2], text)
        for doc_id, text, _ in [*clean_rows, redacted_row]
    ]
    tokenized_df = corpus_pipeline.tokenize(spark, docs_df, data_dir)
    assert to_multiset(tokenized_df) == to_multiset(
        [(*row, len(row[1])) for row in rows]
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder[0]}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder[0])
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "ids", "decoded", "n_tokens"],
        0,
    )
