"""Queries that load, validate and upsert the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.jobs import loading as jobs
from cinetally.plans import common_sql as sql
from cinetally.sources.tables import table_path
from cinetally.storage.scratch import new_scratch_path

# Maps each delimited feed to (field-splitting SQL, minimum field count, validation predicate).
_FEED_RULES = {
    "rating_lines": (sql.RATING_FIELDS, 3, sql.RATING_IS_VALID),
    "archive_rating_lines": (sql.ARCHIVE_FIELDS, 3, sql.RATING_IS_VALID),
    "people_lines": (sql.PEOPLE_FIELDS, 4, sql.PERSON_IS_VALID),
    "weather_lines": (sql.WEATHER_FIELDS, 4, sql.FOURTH_FIELD_IS_INTEGER),
    "purchase_lines": (sql.PURCHASE_FIELDS, 3, sql.PURCHASE_IS_VALID),
}


def scan_ratings_tsv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the new tab-separated rating files into a typed table."""
    path = table_path(sf_dir, "rating_lines")
    return jobs.load_ratings(spark, path, new_scratch_path(spark, "ratings"))


SCAN_RATINGS_TSV_SQL = f"SELECT * FROM {sql.NEW_RATINGS}"


def scan_multichar_delimited(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the ``::``-delimited archive rating files into a typed table."""
    path = table_path(sf_dir, "archive_rating_lines")
    return jobs.load_archive_ratings(
        spark, path, new_scratch_path(spark, "archive-ratings")
    )


SCAN_MULTICHAR_DELIMITED_SQL = f"SELECT * FROM {sql.ARCHIVE_RATINGS}"


def scan_item_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each movie's latest title from the archive catalog, repairing encoding errors."""
    return jobs.load_catalog(
        spark, table_path(sf_dir, "archive_movie_lines"), "::"
    ).drop("genres")


SCAN_ITEM_CATALOG_SQL = f"SELECT * FROM {sql.ARCHIVE_CATALOG}"


def decode_genre_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the current movie catalog, decoding the genre flags into an array of genres."""
    return jobs.load_catalog(spark, table_path(sf_dir, "movies")).drop("line_no")


DECODE_GENRE_FLAGS_SQL = f"SELECT * FROM {sql.CATALOG}"


def scan_csv_positional(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the weather files into a typed table, adding a Fahrenheit temperature column."""
    path = table_path(sf_dir, "weather_lines")
    return jobs.load_weather(spark, path, new_scratch_path(spark, "readings"))


SCAN_CSV_POSITIONAL_SQL = f"""
SELECT *, if(entry_type IN ('TMAX', 'TMIN', 'TAVG'), {sql.fahrenheit_sql("reading")}, NULL) AS temp_f
FROM {sql.READINGS}"""


def scan_csv_header(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the hotel review files into a table of string columns."""
    path = table_path(sf_dir, "review_lines")
    return jobs.load_reviews(spark, path, new_scratch_path(spark, "reviews"))


SCAN_CSV_HEADER_SQL = f"SELECT * FROM {sql.REVIEWS}"


def csv_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile null counts and cardinality per review column, using each file's own header."""
    path = table_path(sf_dir, "review_lines")
    return jobs.profile_csv(spark, path, new_scratch_path(spark, "csv"))


CSV_COLUMN_PROFILE_SQL = """
WITH split AS MATERIALIZED (
    SELECT *, [nullif(trim(field, '"'), '')
               FOR field IN regexp_extract_all(line || ';', '("[^"]*"|[^;]*);', 1)] AS f
    FROM review_lines WHERE trim(line, ' ') <> ''),
named AS MATERIALIZED (
    SELECT file_name, line AS header, f AS names, unnest(list_distinct(f)) AS column_name
    FROM (FROM split QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name))),
counted AS (
    SELECT column_name, f[list_position(names, column_name)] AS value, count(*) AS n
    FROM split JOIN named USING (file_name) WHERE line <> header GROUP BY ALL)
SELECT column_name, file_count, coalesce(sum(n), 0)::BIGINT AS record_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT column_name, count(*) AS file_count FROM named GROUP BY ALL)
LEFT JOIN counted USING (column_name) GROUP BY ALL"""


def scan_adjacency_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the adjacency lists into a table of directed edges."""
    return jobs.load_edges(
        spark, table_path(sf_dir, "graph_lines"), new_scratch_path(spark, "edges")
    )


SCAN_ADJACENCY_LIST_SQL = f"SELECT * FROM {sql.EDGES}"


def feed_validation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each delimited feed's lines by validation status, showing what would fail a strict job."""
    paths = {feed: table_path(sf_dir, feed) for feed in _FEED_RULES}
    return jobs.validate_feeds(spark, new_scratch_path(spark, "invalid-lines"), **paths)


FEED_VALIDATION_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed,
           CASE WHEN line = '' THEN 'empty' WHEN len(f) < {min_fields} THEN 'short'
                WHEN {is_valid_sql} THEN 'valid' ELSE 'bad_value' END AS status,
           count(*) AS line_count, min(line_no) AS first_line_no
    FROM {fields_sql} GROUP BY status"""
    for feed, (fields_sql, min_fields, is_valid_sql) in _FEED_RULES.items()
)


def ratings_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the new rating files into a stored table and return the latest rating per user and movie."""
    target_path = new_scratch_path(spark, "current-ratings")
    jobs.upsert_ratings(spark, table_path(sf_dir, "ratings"), target_path)
    return jobs.upsert_ratings(spark, table_path(sf_dir, "rating_lines"), target_path)


RATINGS_UPSERT_SQL = sql.latest_ratings_sql(
    f"(FROM {sql.VALID_RATINGS} UNION ALL BY NAME FROM {sql.NEW_RATINGS})"
)
