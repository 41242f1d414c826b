"""Input table readers and tokenizer file names for the corpus queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.storage import files

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang`` and any additional columns."""
    return spark.read.parquet(files.join(data_dir, "documents.parquet"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id, text``) that must be excluded from training data."""
    return spark.read.parquet(files.join(data_dir, "benchmark.parquet"))
