"""Small versions of the standard tables, populated with edge-case rows and hot keys.

All data is synthetic, including the deliberately malformed text and encodings.
"""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinetally.sources.tables import SCHEMAS

LARGE_ID = 2**40
NAN, INFINITY = float("nan"), float("inf")
REVIEW_HEADER = (
    "Review id;Guest country;Score;Stay month;Traveler type;Hotel name;Comment"
)


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def _ratings(rng):
    def random_timestamp():
        return utc_datetime(2023, 7, 1) + timedelta(seconds=rng.randrange(140 * 86_400))

    rows = []
    for user in [*range(2, 150), LARGE_ID, LARGE_ID + 1]:
        for item in [50, *rng.sample([*range(1, 15), LARGE_ID], 11)]:
            choices = [1.0, 3.0, 5.0] if item in (13, 14) else [4.0, 4.5, 5.0]
            rows.append((user, item, rng.choice(choices), random_timestamp()))
    # Add a second cluster whose item pairs tie exactly, and a hot-key user with a third of all rows.
    rows += [
        (user, item, 3.0, random_timestamp())
        for user in range(200, 255)
        for item in (70, 71, 72)
    ]
    rows += [
        (1, rng.randrange(40, 340), float(rng.randint(1, 5)), random_timestamp())
        for _ in range(900)
    ]
    # Simulate a client resending one rating: a single rating of movie 401 then gives support above 50.
    rows += [(300, 400, 4.0, utc_datetime(2023, 8, 1))] * 60 + [(300, 401, 4.0, None)]
    return rows + [
        (None, 50, 5.0, random_timestamp()),
        (2, None, 5.0, random_timestamp()),
        (2, 50, None, random_timestamp()),
        (None, None, None, None),
        (3, 50, NAN, random_timestamp()),
        (3, 1, INFINITY, random_timestamp()),
        (3, 2, -INFINITY, random_timestamp()),
        (301, 500, 0.0, utc_datetime(2023, 9, 30, 23, 59, 59)),
        (301, 501, 2.0, utc_datetime(2023, 10, 1)),
        (302, 500, 1.0, utc_datetime(2023, 8, 31, 23, 0)),
        (302, 500, 2.0, utc_datetime(2023, 8, 31, 23, 0)),
        (302, 500, 5.0, None),
        (-4, -7, -1.0, utc_datetime(1969, 12, 31, 23, 59, 59, 500_000)),
    ]


def _generate_movies(rng):
    rows = [
        (item, f"Film {item % 9}", rng.choices([0, 1], k=4)) for item in range(1, 90)
    ]
    return rows + [
        (50, "Replaced", [1, 0, 0, 0]),
        (50, " Anchor ", [0, 2, None, 1]),
        (50, None, [1, 1, 1, 1]),
        (3, "No flags", None),
        (4, "Empty flags", []),
        (5, "", [-1, 0, 0, 0, 0, 1]),
        (None, "No id", [1]),
        (400, None, None),
        (9000, "Unrated", [1]),
        (9001, None, None),
    ]


def _generate_rating_lines(rng, separator, items):
    lines = [
        f"{user}|{item}|{rng.choice(['4', '5', '4.5'])}|{1704067200 + rng.randrange(10**6)}"
        for user in [*range(140, 170), 1]
        for item in rng.sample(items, 4)
    ]
    lines += [
        *["1|0260|5|1"] * 40,
        *["1|7|5|2"] * 30,
        *["1|8|4|3"] * 30,
        "",
        "1",
        "1|2",
        "1|2|",
        "600|2|3",
        "600|3|3||extra",
        "601|999|3.5|1704067200000",
        "302|500|4|1693522800",
        " 1|2|3|4",
        "1|2|NaN|4",
        "1|2|3.|4",
        "1|2|-3|4",
        "|2|3|4",
        "1234567890123456789|2|3|4",
        "999999999999999999|2|3|9999999999",
        "١|2|3|4",
        "1,2,3,4",
        "1:|2|3|4",
        "602|2|3|:4",
    ]
    return [line.replace("|", separator) for line in lines]


_ARCHIVE_MOVIE_LINES = [
    b"260::Anchor::A|B",
    b"7::Old::A",
    b"007::Caf\xe9 \xe2\x82 \xed\xa0\x80 \xf0\x9f\x8e\xac::A",
    b"7::::",
    b"7",
    b"",
    b"9::::A",
    b"10:::",
    b"x::Bad id::A",
    b" 11::Padded id",
    b"12::Title: with colon",
]

_PEOPLE_LINES = [
    *(f"{n},Ann,33,{n * n}" for n in range(25)),
    "1,Bo,13,3",
    "1,Bo,013,4",
    "2,bo,+19,-1",
    "3,bo,20,0",
    "4,,12,999999999",
    "5,,12,999999999",
    "6,,12,999999999,extra",
    "7,,12,-999999999",
    ",No id,15,7",
    '8,"Ann",x,5',
    "9, Zoë ,17,70000",
    "10,Doe, Jo,30,5",
    "11,Too many,30,1234567890",
    "id,name,age,num_friends",
    "12,Short,14",
    "",
]


def _generate_weather_lines(rng):
    lines = [
        f"{station},2023{month:02d}{rng.randint(1, 31):02d},{entry_type},{rng.randint(-5, 5)},,,A,"
        for station in ("HOT", "HOT", "b", "")
        for month in (1, 2)
        for entry_type in ("TMAX", "TMIN", "PRCP", "TAVG", "SNOW") * 8
    ]
    return lines + [
        "COLD,20230131,TMAX,-178",
        "COLD,20230131,TMAX,-179",
        "DRY,20240229,PRCP,0",
        "SPIKE,2023011,TMAX,999999999",
        "SPIKE,00000101,TMIN,-999999999",
        "SPIKE,+2023011,PRCP,+7",
        "OLD,15000101,PRCP,1",
        "X,20230101,tmax,5",
        "X,20230101, TMAX,5",
        "X,20230101,TMAX,5.5",
        "X,20230101,TMAX",
        ",,,",
        "",
    ]


def _generate_purchase_lines(rng):
    customers = [7] * 200 + rng.choices(range(60), k=100)
    lines = [f"{customer},1,{rng.randrange(9999) / 100}" for customer in customers]
    return lines + [
        "100,,16777216.00",
        "0100,x,1.00",
        "101,1,-5",
        "102,1,+5.5",
        "102,1,-5.50,extra",
        "103,1,0",
        f"{LARGE_ID},1,999999999999.99",
        "104,1,1.234",
        "104,1,$1",
        "104,1,NaN",
        ",1,5",
        "104,1",
        "",
    ]


_REVIEW_ROWS = [
    ("a.csv", REVIEW_HEADER),
    *[("a.csv", f"R{n};X;{n % 7};2023-01;{'AB'[n % 2]};Grand;fine") for n in range(20)],
    ("a.csv", 'R20;X;3,5;2023-01;Couple;"Inn; Suites";"a; b"'),
    ("a.csv", 'R21;X;"4";2023-01;"";"Inn; Suites";;extra;more'),
    ("a.csv", "   "),
    ("a.csv", ""),
    ("a.csv", REVIEW_HEADER),
    ("b.csv", "R22;X; 4;2023-01; Couple ; Hôtel, Spa ;no header in this file"),
    (
        "b.csv",
        "R23;X;5;2023-01;Traveler type;Hotel name;values that look like headings",
    ),
    ("b.csv", "R24;X;5;2023-01;Alone;#1 \\ Lodge"),
    ("b.csv", "R25;X"),
    ("b.csv", ";;;;;;"),
    ("b.csv", "\t"),
]


def _generate_graph_lines(rng):
    lines = [
        " ".join(map(str, [node, *rng.sample(range(20, 80), 2)]))
        for node in range(20, 70)
    ]
    lines += [
        "5306 " + " ".join(str(rng.randrange(20, 40)) for _ in range(60)),
        "5306\t5306  100 ",
    ]
    lines += [f"{node} {node + 1}" for node in range(100, 140)]
    return lines + [
        "102 14 14 014",
        f"20 {LARGE_ID}",
        "900",
        "901 901",
        "903 902",
        " 1 2",
        "1,2",
        "1 x",
        "1 1234567890123456789",
        "# comment",
        "",
    ]


def _generate_book_lines(rng):
    words = [f"w{n}" for n in range(160)]
    lines = [
        (rng.choice([1, 1, 2, LARGE_ID]), " ".join(rng.choices(words, k=12)))
        for _ in range(80)
    ]
    edge_cases = [
        "",
        "   ",
        "...",
        " don't  stop ",
        "Café_1 ÜBER",
        "a\tb c",
        "İK K 😀",
        "-x-",
    ]
    return lines + [(3, line) for line in edge_cases] + [(3, "the " * 500)]


_LOG_LINES = [
    "2024-01-01 00:00:00 ERROR ERROR and WARN",
    "2024-01-01 00:59:59 error",
    "2024-01-01 23:10:00 WARN",
    "2024-01-01 23:10:00",
    "2024-01-01 24:00:00 ERROR",
    "2024-02-30 10:00:00 WARN",
    "2024-01-01 10:60:00 INFO",
    "2024-01-01 10:00",
    " 2024-01-01 10:00:00 INFO",
    "\tat somewhere",
    "é A",
    "",
]

_DOCUMENT_ROWS = [
    ("Café café CAFÉ, l'été\nStraße", "fr"),
    ("Café café CAFÉ, l'été\nStraße", "fr"),
    ("İstanbul ΟΔΟΣ café x_1 ٣ ½ 日本語", None),
    ("", "en"),
    (None, "en"),
    ("?!", "de"),
]


def make_edge_case_rows():
    """Return rows by table name, omitting the first column where it is a sequence number."""
    rng = random.Random(7)
    new_ratings = _generate_rating_lines(rng, "\t", [*range(1, 9), 50, 888])
    return {
        "ratings": _ratings(rng),
        "movies": _generate_movies(rng),
        "rating_lines": [
            (f"day-{i % 3}.tsv", line) for i, line in enumerate(new_ratings)
        ],
        "archive_rating_lines": _generate_rating_lines(rng, "::", [260, *range(5, 11)]),
        "archive_movie_lines": _ARCHIVE_MOVIE_LINES,
        "people_lines": _PEOPLE_LINES,
        "weather_lines": _generate_weather_lines(rng),
        "purchase_lines": _generate_purchase_lines(rng),
        "review_lines": _REVIEW_ROWS,
        "graph_lines": _generate_graph_lines(rng),
        "book_lines": _generate_book_lines(rng),
        "log_lines": _LOG_LINES,
        "documents": _DOCUMENT_ROWS,
    }


def write_tables(output_dir, rows_by_table):
    """Write all standard tables to ``output_dir``, empty if no rows are given. Requires a SparkSession."""
    for name, ddl in SCHEMAS.items():
        rows = [
            row if isinstance(row, tuple) else (row,)
            for row in rows_by_table.get(name, [])
        ]
        if name != "ratings":
            rows = [(3 * i + 1, *row) for i, row in enumerate(rows)]
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
