"""DuckDB table expressions shared by the reference SQL of several queries.

They implement the rules as directly as possible, without the optimizations used in the Spark code.
"""

_ID_PATTERN = "'[0-9]{1,18}'"
_INTEGER_PATTERN = "'[+-]?[0-9]{1,9}'"
_RATING_PATTERN = r"'[0-9]{1,9}(\.[0-9]+)?'"
_AMOUNT_PATTERN = r"'[+-]?[0-9]{1,12}(\.[0-9]{1,2})?'"


def _fields_match_sql(**patterns: str) -> str:
    predicates = (
        f"regexp_full_match(f[{field[1:]}], {pattern})"
        for field, pattern in patterns.items()
    )
    return " AND ".join(predicates)


# Predicates on f, the list of a line's fields.
RATING_IS_VALID = _fields_match_sql(f1=_ID_PATTERN, f2=_ID_PATTERN, f3=_RATING_PATTERN)
PERSON_IS_VALID = _fields_match_sql(
    f1=_ID_PATTERN, f3=_INTEGER_PATTERN, f4=_INTEGER_PATTERN
)
AGE_IS_VALID = _fields_match_sql(f3=_INTEGER_PATTERN)
FOURTH_FIELD_IS_INTEGER = _fields_match_sql(f4=_INTEGER_PATTERN)
PURCHASE_IS_VALID = _fields_match_sql(f1=_ID_PATTERN, f3=_AMOUNT_PATTERN)


def split(table: str, separator: str) -> str:
    """Build a subquery that adds ``f``, the list of each line's fields, to ``table``."""
    return f"(SELECT *, string_split(line, '{separator}') AS f FROM {table})"


RATING_FIELDS = split("rating_lines", "\t")
ARCHIVE_FIELDS = split("archive_rating_lines", "::")
PEOPLE_FIELDS = split("people_lines", ",")
WEATHER_FIELDS = split("weather_lines", ",")
PURCHASE_FIELDS = split("purchase_lines", ",")

NEW_RATINGS = f"""(
    SELECT line_no, file_name, f[1]::BIGINT AS user_id, f[2]::BIGINT AS item_id,
           f[3]::DOUBLE AS rating,
           CASE WHEN regexp_full_match(f[4], '[0-9]{{1,10}}') THEN to_timestamp(f[4]::BIGINT)
           END AS rated_at
    FROM {RATING_FIELDS} WHERE {RATING_IS_VALID})"""

ARCHIVE_RATINGS = f"""(
    SELECT line_no, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS item_id,
           TRY_CAST(f[3] AS DOUBLE) AS rating
    FROM {ARCHIVE_FIELDS} WHERE {RATING_IS_VALID})"""

# Patterns over hex-encoded UTF-8: a continuation byte, the first two bytes of three- and four-byte
# sequences, a valid sequence, and a maximal invalid subpart, which maps to one U+FFFD replacement.
_UTF8_CONTINUATION = "[89AB]."
_UTF8_THREE_BYTE_PREFIX = f"(?:E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION})"
_UTF8_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F48.|F[1-3]{_UTF8_CONTINUATION})"
_UTF8_VALID_SEQUENCE = f"[0-7].|(?:C[2-9A-F]|D.|{_UTF8_THREE_BYTE_PREFIX}|{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION}){_UTF8_CONTINUATION}"
_UTF8_INVALID_SEQUENCE = f"{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION}|{_UTF8_FOUR_BYTE_PREFIX}|{_UTF8_THREE_BYTE_PREFIX}|.."
_REPAIRED_LINE = f"""decode(unhex(array_to_string(
    [if(regexp_full_match(piece, '{_UTF8_VALID_SEQUENCE}'), piece, 'EFBFBD')
     FOR piece IN regexp_extract_all(hex(line), '{_UTF8_VALID_SEQUENCE}|{_UTF8_INVALID_SEQUENCE}')], '')))"""

ARCHIVE_CATALOG = f"""(
    SELECT TRY_CAST(f[1] AS BIGINT) AS item_id, arg_max(f[2], line_no) AS title,
           max(line_no) AS line_no
    FROM (SELECT line_no, string_split({_REPAIRED_LINE}, '::') AS f FROM archive_movie_lines)
    WHERE {_fields_match_sql(f1=_ID_PATTERN)} AND array_to_string(f[2:], '') <> ''
    GROUP BY 1)"""

READINGS = f"""(
    SELECT line_no, f[1] AS station_id,
           CASE WHEN regexp_full_match(f[2], '[0-9]{{8}}') AND f[2] NOT LIKE '0000%'
                THEN try_strptime(f[2], '%Y%m%d')::DATE END AS obs_date,
           f[3] AS entry_type, TRY_CAST(f[4] AS INTEGER) AS reading
    FROM {WEATHER_FIELDS} WHERE {FOURTH_FIELD_IS_INTEGER})"""

PURCHASES = f"""(
    SELECT f[1]::BIGINT AS customer_id, f[3]::DECIMAL(18, 2) AS amount
    FROM {PURCHASE_FIELDS} WHERE {PURCHASE_IS_VALID})"""

REVIEWS = """(
    SELECT line_no, f[1] AS review_id, f[2] AS guest_country, f[3] AS score, f[4] AS stay_month,
           f[5] AS traveler_type, f[6] AS hotel_name, f[7] AS review_text
    FROM (SELECT line_no,
                 [nullif(trim(field, '"'), '')
                  FOR field IN regexp_extract_all(line || ';', '("[^"]*"|[^;]*);', 1)] AS f
          FROM review_lines
          WHERE trim(line, ' ') <> '' AND NOT starts_with(line, 'Review id;')))"""

ADJACENCY = r"""(
    SELECT regexp_extract_all(line, '[0-9]+')::BIGINT[] AS ids FROM graph_lines
    WHERE regexp_full_match(line, '[0-9]{1,18}([[:space:]]+[0-9]{1,18})*[[:space:]]*'))"""

EDGES = f"(SELECT ids[1] AS src, unnest(ids[2:]) AS dst FROM {ADJACENCY})"

VALID_RATINGS = """(
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating))"""

GOOD_RATINGS = f"(SELECT * FROM {VALID_RATINGS} WHERE rating >= 3)"

CATALOG = """(
    SELECT item_id, title,
           coalesce([(i - 1)::INTEGER FOR i IN generate_series(1, len(genre_flags))
                     IF genre_flags[i] > 0], []) AS genres
    FROM movies WHERE item_id IS NOT NULL AND title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no DESC) = 1)"""


def latest_ratings_sql(ratings: str) -> str:
    """Build a query for the latest rating per user and film, breaking ties by highest rating."""
    return f"""
    SELECT user_id, item_id, rating, rated_at FROM {ratings}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""


def fahrenheit_sql(tenths_celsius: str) -> str:
    """Build SQL that converts tenths of a degree Celsius to Fahrenheit using exact decimals."""
    return f"({tenths_celsius}::DECIMAL(15, 0) * 0.18 + 32)::DOUBLE"


def connected_components_sql(edges_sql: str) -> str:
    """Build a connected components query over ``src, dst`` edges listed in both directions."""
    return f"""
    WITH RECURSIVE links AS MATERIALIZED ({edges_sql}),
    reach(node_id, origin) AS (
        SELECT src, src FROM links GROUP BY src HAVING src <= min(dst)
        UNION
        SELECT dst, origin FROM reach JOIN links ON src = node_id WHERE dst > origin)
    SELECT node_id, min(origin) AS component_id,
           count(*) OVER (PARTITION BY min(origin)) AS component_size
    FROM reach GROUP BY node_id"""
