"""Test raw file readers and output sinks. All file content is synthetic."""

import gzip

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from cinetally.jobs import loading
from cinetally.jobs.ratings import ratings_histogram
from cinetally.jobs.text import word_count_normalized
from cinetally.sources import feeds, sinks
from cinetally.sources.adjacency import parse_adjacency
from cinetally.sources.catalog import read_catalog
from cinetally.sources.delimited import Field, FeedLayout
from cinetally.sources.lines import read_lines
from cinetally.sources.rejects import MalformedInputError
from cinetally.sources.reviews import parse_reviews, select_by_header
from tests.helpers import (
    assert_same_table,
    create_df,
    create_lines_df,
    settings,
    collect_tuples,
    write_lines,
    read_output_lines,
)
from tests.odd_tables import REVIEW_HEADER

MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def test_lines_are_numbered_across_splits_and_files_in_name_order(spark, tmp_path):
    lines = ["" if n % 50 == 0 else f"line {n} " + "x" * (n % 31) for n in range(900)]
    write_lines(tmp_path / "a.txt", lines[:100])
    write_lines(tmp_path / "b.txt", lines[100:800])
    write_lines(tmp_path / "c.txt", [])
    (tmp_path / "d.txt.gz").write_bytes(
        gzip.compress("\r\n".join(lines[800:]).encode())
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 2000,
        "spark.sql.files.openCostInBytes": 1,
    }
    with settings(spark, small_split_conf):
        numbered_rows = sorted(collect_tuples(read_lines(spark, str(tmp_path))))
    assert [(line_no, line) for line_no, _, line in numbered_rows] == list(
        enumerate(lines, 1)
    )
    assert [numbered_rows[index][1] for index in (99, 100, 899)] == [
        "a.txt",
        "b.txt",
        "d.txt.gz",
    ]


def test_every_line_is_parsed_or_rejected(spark, tmp_path):
    lines = ["1,Ann,33,2,extra", "", "2,Bo", "3,Cy,x,1", '4,"D,5,6']
    path = write_lines(tmp_path / "people.csv", lines)
    rejects_path = str(tmp_path / "rejects")
    valid_df = feeds.read_feed(spark, path, feeds.PEOPLE, rejects_path).drop(
        "file_name"
    )
    assert collect_tuples(valid_df) == [(1, 1, "Ann", 33, 2), (5, 4, '"D', 5, 6)]
    assert collect_tuples(
        spark.read.parquet(rejects_path).select(
            "line_no", "file_name", "status", "line"
        )
    ) == [
        (2, "people.csv", "empty", ""),
        (3, "people.csv", "short", "2,Bo"),
        (4, "people.csv", "bad_value", "3,Cy,x,1"),
    ]


def test_strict_mode_validates_only_selected_fields(spark, tmp_path):
    path = write_lines(tmp_path / "people.csv", ["1,Ann,33,2", "2,Ann,x,3"])
    with pytest.raises(
        MalformedInputError, match="1 malformed people_lines lines, from line 2"
    ):
        feeds.read_feed(spark, path, feeds.PEOPLE, strict=True)
    layout_without_age = feeds.PEOPLE.only("name", "num_friends")
    assert feeds.read_feed(spark, path, layout_without_age, strict=True).count() == 2


@pytest.mark.parametrize("separator", ["|", "::", ".", "\t", "\\"])
def test_separators_are_matched_literally_from_left_to_right(spark, separator):
    fields = tuple(map(Field.from_text, ["n:2:integer", "word:0:text", "day:3:date?"]))
    lines = map(separator.join, [["a", ":b", "3"], ["a", "b", "c", "4"], ["a", "3"]])
    parsed_df = FeedLayout("test", separator, fields).rows(
        create_lines_df(spark, lines)
    )
    assert collect_tuples(parsed_df) == [(1, 3, "a", None)]


@pytest.mark.parametrize("text", ["age", "age:x:integer", "age:1:float"])
def test_invalid_field_spec_raises(text):
    with pytest.raises(ValueError, match="name:position:type"):
        Field.from_text(text)


def test_catalog_keeps_last_title_and_replaces_invalid_utf8(spark, tmp_path):
    path = tmp_path / "films.dat"
    rejects_path = str(tmp_path / "rejects")
    # The last byte of the fifth line is deliberately invalid UTF-8.
    path.write_bytes(b"1::Old\n1::New\n1\n3::\n4::Caf\xe9\nx::Bad\n5::::Drama\n")
    catalog_df = read_catalog(spark, str(path), "::", rejects_path).select(
        "item_id", "title", "line_no"
    )
    assert sorted(collect_tuples(catalog_df)) == [
        (1, "New", 2),
        (4, "Caf�", 5),
        (5, "", 7),
    ]
    assert collect_tuples(
        spark.read.parquet(rejects_path).select("line_no", "line")
    ) == [(6, "x::Bad")]


def test_pipe_delimited_catalog_parses_genre_flags(spark, tmp_path):
    path = write_lines(
        tmp_path / "films", ["1|One|01-Jan-1995||page|0|1|x|1|", "2|Two"]
    )
    catalog_df = read_catalog(spark, path).select("item_id", "genres")
    assert sorted(collect_tuples(catalog_df)) == [(1, [1, 3]), (2, [])]


def test_parse_adjacency_handles_very_long_lines(spark):
    line = " ".join(map(str, range(200_001)))
    parsed = parse_adjacency(create_lines_df(spark, [line, line + " x"]))
    assert parsed.rows.filter("src = 0").count() == 200_000
    assert collect_tuples(parsed.rejected.select("line_no")) == [(2,)]


def test_parse_reviews_unquotes_fields_and_preserves_whitespace(spark):
    long_text = "word; " * 20_000
    line = f'R1;"";" 4 ";;"say ""hi""";5" Inn;"{long_text}";extra'
    assert collect_tuples(
        parse_reviews(create_lines_df(spark, [REVIEW_HEADER, line]))
    ) == [(2, "R1", None, " 4 ", None, 'say "hi"', '5" Inn', long_text)]


def test_review_columns_are_resolved_from_per_file_headers(spark, tmp_path):
    write_lines(tmp_path / "a.csv", [REVIEW_HEADER, "R1;X;5;2023-01;Family;Grand;"])
    write_lines(
        tmp_path / "b.csv", ['"Hotel name";Pool;Traveler type', "Lodge;NO;Alone"]
    )
    reviews_df = select_by_header(
        read_lines(spark, str(tmp_path)), "Hotel name", "Traveler type"
    )
    assert sorted(collect_tuples(reviews_df)) == [
        (2, "Grand", "Family"),
        (4, "Lodge", "Alone"),
    ]


def test_load_reviews_handles_reordered_extra_and_quoted_headers(spark, tmp_path):
    write_lines(
        tmp_path / "in/1/r.csv", ["Hotel name;Traveler type;Score", "Grand;Family;5"]
    )
    write_lines(tmp_path / "in/2/r.csv", ["", 'Pool;"Score";Review id', "NO;3;R2"])
    assert sorted(
        collect_tuples(loading.load_reviews(spark, f"{tmp_path}/in", f"{tmp_path}/out"))
    ) == [
        (2, None, None, "5", None, "Family", "Grand", None),
        (5, "R2", None, "3", None, None, None, None),
    ]


def test_profile_csv_loads_and_profiles_files_with_different_schemas(spark, tmp_path):
    write_lines(
        tmp_path / "in/a.csv", ['"a;b";;c.d;c.d', "y;-;1;2", '"a;b";;c.d;c.d', 'x;;""']
    )
    write_lines(tmp_path / "in/b.csv", ["C.d;c.d", "7;1;beyond"])
    write_lines(tmp_path / "in/c.csv", ["line_no"])
    assert sorted(
        collect_tuples(loading.profile_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out"))
    ) == [
        ("C.d", 1, 1, 0, 1, "7", 1),
        ("a;b", 1, 2, 0, 2, "x", 1),
        ("c.d", 2, 3, 1, 1, "1", 2),
        ("line_no", 1, 0, 0, 0, None, 0),
    ]
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert output_df.columns == ["line_no", "a;b", "c.d", "C.d_", "line_no_"]
    assert sorted(row[:4] for row in collect_tuples(output_df)) == [
        (2, "y", "1", None),
        (4, "x", None, None),
        (6, None, "1", "7"),
    ]


def test_partitioned_parquet_read_matches_unpartitioned(spark, odd_dir, tmp_path):
    for name, job in [
        ("ratings", ratings_histogram),
        ("book_lines", word_count_normalized),
    ]:
        unpartitioned_path = f"{odd_dir}/{name}.parquet"
        partitioned_path = str(tmp_path / name)
        df = spark.read.parquet(unpartitioned_path).selectExpr(
            "*", "2023 AS y", "pmod(hash(*), 2) AS m"
        )
        df.write.partitionBy("y", "m").parquet(partitioned_path)
        assert_same_table(
            job(spark, partitioned_path).toArrow(),
            job(spark, unpartitioned_path).toArrow(),
        )


def test_feed_without_valid_lines_raises_unless_empty(spark, tmp_path):
    with pytest.raises(MalformedInputError, match="no valid line"):
        feeds.read_ratings(
            spark, write_lines(tmp_path / "commas.parquet", ["PAR1", "1,2,5"])
        )
    assert feeds.read_ratings(spark, write_lines(tmp_path / "empty", [])).isEmpty()


def test_line_numbering_does_not_modify_or_depend_on_session_config(spark, tmp_path):
    lines_df = read_lines(spark, write_lines(tmp_path / "a.txt", range(1, 2001)))
    assert spark.conf.get(MIN_PARTITIONS_KEY, None) is None
    with settings(spark, {MIN_PARTITIONS_KEY: 7, "spark.sql.files.openCostInBytes": 1}):
        assert lines_df.filter("line_no = line").count() == 2000


def test_csv_round_trip(spark, tmp_path):
    values = [(" padded ", 1), ('a,"b" \\', 2), (None, 3), ("#4", 4), ("é;", None)]
    df = create_df(spark, values, "`Hotel name` string, count bigint")
    output_dir = tmp_path / "out"
    sinks.write_csv(df.repartition(3), str(output_dir), single_file=True)
    assert len(list(output_dir.glob("part-*"))) == 1
    assert read_output_lines(output_dir)[0] == "Hotel name,count"
    assert set(
        collect_tuples(sinks.read_csv(spark, str(output_dir), df.schema))
    ) == set(values)
    with pytest.raises(AnalysisException, match="already exists"):
        sinks.write_csv(df, str(output_dir))


def test_sorted_text_is_in_numeric_order_across_files(spark, tmp_path):
    unsorted_df = spark.range(1000).selectExpr("id * 7 % 1000 AS n")
    sinks.write_sorted_text(
        unsorted_df, str(tmp_path / "out"), col("n").cast("string"), ["n"]
    )
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert read_output_lines(tmp_path / "out") == [str(n) for n in range(1000)]
