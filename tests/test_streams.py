"""Test that streams match batch results for any micro-batch split and recover from failures."""

import random
import threading
import time
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cinetally.jobs import streams as jobs
from cinetally.plans.common_sql import NEW_RATINGS
from cinetally.plans.directory import QUERIES, get_reference_sql
from cinetally.streaming import summaries
from cinetally.streaming.feed import TriggerConfig, get_rejects_table
from tests.helpers import (
    assert_same_table,
    run_sql,
    run_sql_as_tuples,
    stop_before_commit,
    collect_tuples,
    write_lines,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
SOURCE_TABLE_BY_STREAM = {
    "stream_word_count": "book_lines",
    "stream_log_matches": "log_lines",
    "stream_daily_ratings_histogram": "ratings",
    "stream_top_items": "ratings",
    "stream_latest_ratings": "ratings",
    "stream_station_maxima": "weather_lines",
    "stream_customer_totals": "purchase_lines",
    "stream_similar_items": "ratings",
}


def remove_last_commit(output_dir):
    """Simulate a failure after a batch is written but before the checkpoint records its commit."""
    for commit_log_dir in Path(output_dir).glob("**/progress/*/commits"):
        last_batch_id = max(int(entry.name) for entry in commit_log_dir.glob("[0-9]*"))
        (commit_log_dir / str(last_batch_id)).unlink()
        (commit_log_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_STREAM)
def test_stream_matches_batch_result_with_out_of_order_input_and_two_failures(
    spark, odd_dir, tmp_path, name
):
    input_dir = tmp_path / "arriving.parquet"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    table = pq.read_table(f"{odd_dir}/{SOURCE_TABLE_BY_STREAM[name]}.parquet")
    shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
    job_kwargs = {
        "stream_top_items": {"catalog": f"{odd_dir}/movies.parquet"},
        "stream_similar_items": {"item_id": 50},
    }.get(name, {})

    def write_batch(batch_index):
        pq.write_table(
            table.take(shuffled_indices[batch_index::3]),
            input_dir / f"{batch_index}.parquet",
        )

    def run_stream():
        return getattr(jobs, name)(
            spark,
            str(input_dir),
            output=output_dir,
            pace=ONE_FILE_PER_BATCH,
            **job_kwargs,
        )

    write_batch(0)
    run_stream()
    remove_last_commit(output_dir)
    write_batch(1)
    with stop_before_commit("/table/0000000001-"), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    write_batch(2)
    assert_same_table(run_stream().toArrow(), run_sql(odd_dir, get_reference_sql(name)))


def test_malformed_lines_are_rejected_with_file_name_and_line_number(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_lines(input_dir / "a.csv", ["1,1,2.50", "broken"])
    write_lines(input_dir / "b.csv", ["1,1,$", "1,1,2.50", "1,1,-1"])
    totals_df = jobs.stream_customer_totals(spark, str(input_dir), output_dir)
    assert collect_tuples(totals_df) == [(1, 3, 4)]
    rejected_df = (
        get_rejects_table(spark, output_dir)
        .read()
        .select("file_name", "line_no", "status")
    )
    assert sorted(collect_tuples(rejected_df)) == [
        ("a.csv", 2, "short"),
        ("b.csv", 1, "bad_value"),
    ]


def test_stream_fails_on_wrong_feed_format(spark, tmp_path):
    write_lines(tmp_path / "in" / "ratings.tsv", ["1\t2\t5"])
    with pytest.raises(
        StreamingQueryException, match="no valid line of purchase_lines"
    ):
        jobs.stream_customer_totals(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_stateful_stream_reads_raw_rating_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    assert jobs.stream_daily_ratings_histogram(
        spark, str(input_dir), output_dir
    ).isEmpty()
    write_lines(input_dir / "a.tsv", ["1\t2\t5\t86399", "", "1\t3\t5\t0", "1\t3\t5"])
    histogram_df = jobs.stream_daily_ratings_histogram(
        spark, str(input_dir), output_dir
    )
    assert [(str(day), *rest) for day, *rest in collect_tuples(histogram_df)] == [
        ("1970-01-01", 5.0, 2)
    ]
    assert collect_tuples(
        get_rejects_table(spark, output_dir).read().select("line_no")
    ) == [(2,)]


def test_polling_stream_updates_table_until_stopped(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_lines(input_dir / "a.txt", ["to be"])
    table = summaries.WORD_COUNTS.table(spark, output_dir)
    job_args = (spark, str(input_dir), output_dir, TriggerConfig(poll_seconds=0.2))
    stream_thread = threading.Thread(target=jobs.stream_word_count, args=job_args)

    def wait_for_counts(batch_id):
        deadline = time.monotonic() + 120
        while table.latest_version() != batch_id and time.monotonic() < deadline:
            time.sleep(0.1)
        return dict(collect_tuples(jobs.read_summary(spark, "word_count", output_dir)))

    stream_thread.start()
    try:
        assert wait_for_counts(0) == {"to": 1, "be": 1}
        Path(write_lines(tmp_path / "b.txt", ["To do"])).rename(input_dir / "b.txt")
        assert wait_for_counts(1) == {"to": 2, "be": 1, "do": 1}
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()


def corrupt_files_without_user(output_dir, user_id):
    """Deliberately corrupt the stored rating files that do not contain ``user_id``."""
    paths_to_corrupt = [
        path
        for path in Path(output_dir).glob("**/*ratings/*/*/*/*.parquet")
        if user_id not in pq.ParquetFile(path).read()["user_id"].to_pylist()
    ]
    for path in paths_to_corrupt:
        path.write_bytes(b"ruined")
    assert len(paths_to_corrupt) >= 7


def test_partitioned_parquet_stream_matches_unpartitioned(spark, odd_dir, tmp_path):
    ratings_df = spark.read.parquet(f"{odd_dir}/ratings.parquet")
    input_dir = str(tmp_path / "ratings")
    ratings_df.selectExpr("*", "year(rated_at) AS y").write.partitionBy("y").parquet(
        input_dir
    )
    result = jobs.stream_daily_ratings_histogram(
        spark, input_dir, str(tmp_path / "out")
    ).toArrow()
    assert_same_table(
        result, run_sql(odd_dir, get_reference_sql("stream_daily_ratings_histogram"))
    )


def test_als_refresh_returns_recommendations_for_every_user_in_new_files(
    spark, small_dir
):
    expected_counts = run_sql_as_tuples(
        small_dir, f"SELECT DISTINCT user_id, 10 FROM {NEW_RATINGS}"
    )
    recommendations_df = QUERIES["stream_als_refresh"](spark, small_dir)
    assert sorted(
        collect_tuples(recommendations_df.groupBy("user_id").count())
    ) == sorted(expected_counts)
