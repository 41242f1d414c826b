"""Parsing of hotel reviews: semicolon-delimited CSV with columns resolved by each file's header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_intersect, coalesce, col, get, lit, size

from cinetally.operators.partitioning import sized_for_join
from cinetally.sources import headed

# Maps the standard header names, in file order, to output column names.
STANDARD_HEADER = {
    "Review id": "review_id",
    "Guest country": "guest_country",
    "Score": "score",
    "Stay month": "stay_month",
    "Traveler type": "traveler_type",
    "Hotel name": "hotel_name",
    "Comment": "review_text",
}
_HEADER_PREFIX = "Review id;"
_MIN_HEADINGS = 2


def parse_reviews(lines: DataFrame) -> DataFrame:
    """Return ``line_no`` and the seven standard string columns, null where empty or missing."""
    return select_by_header(lines, *STANDARD_HEADER)


def select_by_header(lines: DataFrame, *header_names: str) -> DataFrame:
    """Select ``line_no`` and the ``header_names`` columns, located using each file's header.

    Supports exports with missing, extra or reordered columns. A file whose first line has fewer
    than two known column names is assumed to be headerless and to use the standard layout.
    """
    if "file_name" not in lines.columns:
        lines = lines.withColumn("file_name", lit(""))
    known_names = array_intersect("names", lit([*STANDARD_HEADER, *header_names]))
    header_positions = array(*map(headed.position_of, header_names)).alias("places")
    headers = headed.extract_file_headers(lines).filter(
        size(known_names) >= _MIN_HEADINGS
    )
    records = (
        headed.drop_blank_lines(lines)
        .filter(~col("line").startswith(_HEADER_PREFIX))
        .join(
            sized_for_join(headers.select("file_name", "header", header_positions)),
            "file_name",
            "left",
        )
        .filter("line IS DISTINCT FROM header")
    )
    default_positions = {name: index for index, name in enumerate(STANDARD_HEADER)}
    positions = {
        STANDARD_HEADER.get(name, name): coalesce(
            get("places", index), lit(default_positions.get(name, -1))
        )
        for index, name in enumerate(header_names)
    }
    return headed.select_fields(records, positions)
