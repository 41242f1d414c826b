"""Test jobs on raw text files: sort order, reports, outputs and strict mode. All data is synthetic."""

from decimal import Decimal

import pytest

from cinetally.jobs import graph, loading, ratings, similarity, summaries, text
from cinetally.operators.similarity.sums import Thresholds
from cinetally.sources.rejects import MalformedInputError
from tests.helpers import (
    SimulatedJobFailure,
    stop_before_commit,
    collect_tuples,
    write_lines,
    read_output_lines,
)
from tests.odd_tables import REVIEW_HEADER

RATING_LINES = [
    "1 10 5 100",
    "1 20 5 100",
    "1 30 10 100",
    "2 10 3 100",
    "2 20 3 100",
    "3 20 4 100",
]
CATALOG_LINES = ["10|Ten||||1|0", "20|Twenty||||0|1"]
LENIENT_THRESHOLDS = Thresholds(score=0.5, support=0)


@pytest.fixture
def site(tmp_path):
    """Write tab-separated ratings and a pipe-separated catalogue, and return their paths."""
    tsv_lines = [line.replace(" ", "\t") for line in RATING_LINES]
    return write_lines(tmp_path / "ratings.tsv", tsv_lines), write_lines(
        tmp_path / "films", CATALOG_LINES
    )


@pytest.fixture
def feed(tmp_path):
    return lambda *lines: write_lines(tmp_path / "feed.txt", lines)


def test_counts_lines_containing_each_search_string(spark, feed):
    counts_df = text.count_lines_containing(
        spark, feed("banana", "tree", "A"), ["a", "e", "%", "a"]
    )
    assert collect_tuples(counts_df) == [("a", 1), ("e", 1), ("%", 0)]


def test_word_count_report_is_sorted_by_ascending_count(spark, feed):
    report_df = text.word_count_sorted(spark, feed("The cat, the hat.", "", "..."))
    assert [row.report_line for row in report_df.collect()] == [
        ": 1",
        "cat: 1",
        "hat: 1",
        "the: 2",
    ]


@pytest.mark.parametrize("job", [text.word_count_raw, text.word_count_normalized])
def test_word_count_can_drop_empty_tokens(spark, feed, job):
    assert collect_tuples(job(spark, feed(" a  a", ""), drop_empty=True)) == [("a", 2)]


def test_averages_are_truncated_and_sorted_by_key(spark, feed):
    path = feed("1,b,33,3", "2,b,33,4", "3,B,9,-1", "4,B,9,0")
    assert collect_tuples(summaries.avg_friends_by_age(spark, path)) == [
        (9, 0),
        (33, 3),
    ]
    assert collect_tuples(summaries.avg_friends_by_name(spark, path)) == [
        ("B", 0),
        ("b", 3),
    ]


def test_age_range_job_registers_all_members_as_view(spark, feed):
    path = feed(*(f"{age},Ann,{age},1" for age in (12, 13, 19, 20)))
    teenagers_df = summaries.members_in_age_range(spark, path, view="members")
    assert [row.age for row in teenagers_df.collect()] == [13, 19]
    assert collect_tuples(spark.sql("SELECT sum(num_friends) FROM members")) == [(4,)]


def test_station_reports_are_sorted_by_station(spark, feed, tmp_path):
    path = feed(
        "B,,TMAX,99999", "A,,TMAX,-75", "A,,TMAX,323", "A,,TMIN,400", "C,,PRCP,12"
    )
    summaries.max_temperature_by_station(spark, path, report=str(tmp_path / "hot"))
    summaries.max_precipitation_by_station(spark, path, report=str(tmp_path / "wet"))
    assert read_output_lines(tmp_path / "hot") == [
        "A max temperature: 90.14 F",
        "B max temperature: 18031.82 F",
    ]
    assert read_output_lines(tmp_path / "wet") == ["C max precipitation: 12"]


def test_customer_totals_preserve_decimal_precision_and_sort_descending(spark, feed):
    totals_df = summaries.customer_totals(
        spark, feed("1,1,5", "2,1,16777216.00", "2,1,1.01", "0,1,5")
    )
    assert collect_tuples(totals_df) == [
        (1, 2, Decimal("16777217.01")),
        (2, 0, 5),
        (3, 1, 5),
    ]


def test_review_counts_write_single_csv_and_refuse_to_overwrite(spark, feed, tmp_path):
    input_path = feed(REVIEW_HEADER, *[";;;;Family; Inn, Spa"] * 2, "R3")
    output_path = tmp_path / "counts"
    summaries.count_by_hotel_and_traveler(spark, input_path, str(output_path))
    header, *lines = read_output_lines(output_path)
    assert header == "Hotel name,Traveler type,count"
    assert sorted(lines) == ['" Inn, Spa",Family,2', ",,1"]
    with pytest.raises(FileExistsError):
        summaries.count_by_hotel_and_traveler(spark, input_path, str(output_path))


def test_rating_counts_are_sorted(spark, site):
    histogram_df = ratings.ratings_histogram(spark, site[0])
    assert collect_tuples(histogram_df) == [(3, 2), (4, 1), (5, 2), (10, 1)]
    popularity_df = ratings.item_popularity(spark, *site)
    assert collect_tuples(popularity_df) == [
        (1, 30, None, 1),
        (2, 10, "Ten", 2),
        (3, 20, "Twenty", 3),
    ]
    assert collect_tuples(ratings.top_items(spark, *site, k=2)) == [
        (1, 20, "Twenty", 3),
        (2, 10, "Ten", 2),
    ]


def test_loaded_table_is_valid_input_for_downstream_jobs(spark, site, tmp_path):
    loading.load_ratings(spark, site[0], str(tmp_path / "typed"), strict=True)
    assert ratings.item_popularity(spark, str(tmp_path / "typed")).count() == 3


def test_user_history_is_read_from_written_table(spark, site, tmp_path):
    ratings.write_histories(spark, *site, str(tmp_path / "histories"))
    history_df = ratings.user_history(spark, str(tmp_path / "histories"), 2)
    assert sorted(collect_tuples(history_df)) == [
        (2, 10, "Ten", 3),
        (2, 20, "Twenty", 3),
    ]


def test_similar_items_report_header_contains_title(spark, site, tmp_path):
    similarity.similar_items(
        spark, *site, 10, thresholds=LENIENT_THRESHOLDS, report=str(tmp_path / "report")
    )
    assert read_output_lines(tmp_path / "report") == [
        "Top 10 similar movies for Ten",
        "Twenty\tscore: 1.0\tstrength: 2",
        "(film 30)\tscore: 1.0\tstrength: 1",
    ]


def test_similar_items_match_for_double_colon_files_and_stored_matrix(
    spark, site, tmp_path
):
    expected = collect_tuples(
        similarity.similar_items(spark, *site, 20, thresholds=LENIENT_THRESHOLDS)
    )
    archive_path = write_lines(
        tmp_path / "r.dat", [line.replace(" ", "::") for line in RATING_LINES]
    )
    titles_path = write_lines(tmp_path / "m.dat", ["10::Ten::Drama|War"])
    large_df = similarity.similar_items_large(
        spark, f"file://{archive_path}", titles_path, 20, 50, LENIENT_THRESHOLDS
    )
    assert collect_tuples(large_df) == expected

    store_path = str(tmp_path / "store")
    similarity.create_matrix(spark, site[0], store_path)
    stored_df = similarity.stored_similar_items(
        spark, store_path, site[1], 20, 10, LENIENT_THRESHOLDS
    )
    assert collect_tuples(stored_df) == expected


def test_export_matrix_writes_output_and_refuses_to_overwrite(spark, site, tmp_path):
    exported_df = similarity.export_matrix(spark, site[0], str(tmp_path / "matrix"))
    assert sorted(row[:3] for row in exported_df.collect()) == [
        (1, 10, 20),
        (2, 10, 30),
        (3, 20, 30),
    ]
    assert read_output_lines(tmp_path / "matrix")[1:] == [
        "((10,30),(1.0,1))",
        "((20,30),(1.0,1))",
    ]
    with pytest.raises(FileExistsError):
        similarity.export_matrix(spark, site[0], str(tmp_path / "matrix"))


def test_upsert_is_atomic_and_idempotent(spark, feed, tmp_path):
    table_path = str(tmp_path / "current")

    def read_current_ratings():
        return sorted(
            collect_tuples(loading.current_ratings(spark, table_path).drop("rated_at"))
        )

    loading.upsert_ratings(
        spark, feed("1\t1\t3\t200", "1\t2\t3\t200", "1\t3\t3\t200"), table_path
    )
    updates_path = feed(
        "1\t1\t5\t100", "1\t2\t4\t200", "1\t3\t1\t300", "1\t3\t5", "1\t4\t2"
    )
    with stop_before_commit(table_path), pytest.raises(SimulatedJobFailure):
        loading.upsert_ratings(spark, updates_path, table_path)
    assert read_current_ratings() == [(1, 1, 3), (1, 2, 3), (1, 3, 3)]
    for _ in range(2):
        loading.upsert_ratings(spark, updates_path, table_path)
        assert read_current_ratings() == [(1, 1, 3), (1, 2, 4), (1, 3, 1), (1, 4, 2)]


def test_validation_counts_and_writes_invalid_lines(spark, feed, tmp_path):
    output_path = str(tmp_path / "invalid")
    report_df = loading.validate_feeds(
        spark, output_path, purchase_lines=feed("1,1,1", "1,1", "2,2")
    )
    assert sorted(row[1:] for row in report_df.collect()) == [
        ("short", 2, 2),
        ("valid", 1, 1),
    ]
    assert collect_tuples(
        spark.read.parquet(output_path).select("feed", "line_no", "status")
    ) == [
        ("purchase_lines", 2, "short"),
        ("purchase_lines", 3, "short"),
    ]


@pytest.mark.parametrize(
    ("job", "arguments"),
    [
        (summaries.avg_friends_by_age, ()),
        (summaries.avg_friends_by_name, ()),
        (summaries.members_in_age_range, ()),
        (summaries.max_temperature_by_station, ()),
        (summaries.max_precipitation_by_station, ()),
        (summaries.customer_totals, ()),
        (ratings.ratings_histogram, ()),
        (loading.load_catalog, ()),
        (loading.load_weather, ("unused",)),
        (loading.load_ratings, ("unused",)),
        (loading.load_archive_ratings, ("unused",)),
        (loading.load_edges, ("unused",)),
        (graph.degrees_of_separation, (1, 2)),
        (similarity.similar_items_large, ("unused", 1)),
    ],
)
def test_strict_mode_fails_on_malformed_line_and_writes_it_to_rejects(
    spark, feed, tmp_path, job, arguments
):
    rejects_path = str(tmp_path / "rejects")
    with pytest.raises(MalformedInputError):
        job(spark, feed("not|valid"), *arguments, rejects=rejects_path, strict=True)
    assert collect_tuples(
        spark.read.parquet(rejects_path).select("line_no", "line")
    ) == [(1, "not|valid")]
