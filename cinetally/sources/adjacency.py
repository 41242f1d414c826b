"""Adjacency list parsing. Each line is a node ID and its neighbour IDs, separated by whitespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from cinetally.functions.fields import ID, as_single_row_generator, fully_matches
from cinetally.functions.tokens import extract_tokens
from cinetally.sources.lines import read_lines
from cinetally.sources.rejects import ParseResult, to_reject_records
from cinetally.storage.scratch import store

_FEED_NAME = "graph_lines"

# The possessive quantifier stops the regex engine recursing once per neighbour on very long lines.
_ADJACENCY_LINE_PATTERN = rf"{ID.pattern}(?:\s++{ID.pattern})*+\s*+"


def parse_adjacency(lines: DataFrame) -> ParseResult:
    """Parse adjacency lines into one ``src, dst`` row per edge, keeping duplicates and self-loops.

    A line without neighbours yields one row with a null ``dst``, so the node is preserved.
    The parsed lines are materialized because graph jobs read them several times.
    """
    line = col("line")
    extracted_ids = extract_tokens(line, "[0-9]+").try_cast("array<bigint>")
    ids = as_single_row_generator(
        when(fully_matches(line, _ADJACENCY_LINE_PATTERN), extracted_ids)
    )
    parsed_df = store(
        lines.withColumn("ids", ids).withColumn("line", when(isnull("ids"), line))
    )
    edges = parsed_df.filter("ids IS NOT NULL").selectExpr(
        "ids[0] AS src", "explode_outer(slice(ids, 2, size(ids))) AS dst"
    )
    status = when(line == "", "empty").otherwise("bad_value")
    return ParseResult(
        _FEED_NAME,
        edges,
        to_reject_records(parsed_df.filter("line IS NOT NULL"), _FEED_NAME, status),
    )


def read_edges(
    spark: SparkSession,
    path: str,
    rejects_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read edges from adjacency list files, writing malformed lines to the rejects table."""
    return parse_adjacency(read_lines(spark, path)).accept(path, rejects_path, strict)
