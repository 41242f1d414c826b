"""Pipeline that cleans and tokenizes raw documents for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last return the columns of ``docs``. The first stage drops null and empty texts, and the second
drops duplicate rows. Extra columns pass through regardless of name. Empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from cinetally.llm.common.tokenizer_files import resolve_tokenizer_path
from cinetally.llm.decontamination import remove_contaminated
from cinetally.llm.language_id import model as language_id
from cinetally.llm.near_duplicates.grouping import drop_near_duplicates
from cinetally.llm.pieces import SentencePieceCodec
from cinetally.llm.pii.spans import redact
from cinetally.llm.tables import (
    SENTENCEPIECE_MODEL_FILE,
    read_benchmark,
    read_documents,
)
from cinetally.storage.scratch import Workspace, store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and drop those in unknown languages."""
    return language_id.filter_identified(docs, language_id.train(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each group of near-duplicates (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with an item of the benchmark in ``sf_dir``."""
    return remove_contaminated(docs, read_benchmark(spark, sf_dir))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and update ``n_chars`` if present."""
    return redact(docs, length_column="n_chars" if "n_chars" in docs.columns else None)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, the SentencePiece ``ids``, their ``decoded`` text, and ``n_tokens``."""
    encoded_df = SentencePieceCodec(
        spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ).encode(docs, with_decoded=True)
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint"))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    *cleaning_stages, final_stage = (stage for _, stage in PIPELINE_STAGES)
    docs = read_documents(spark, sf_dir)
    with Workspace(spark) as workspace:
        for stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))
