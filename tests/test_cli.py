"""Tests for the CLI, run in-process with the shared test SparkSession."""

import pytest

from cinetally import cli
from cinetally.plans.directory import QUERIES
from tests.helpers import collect_tuples, write_lines


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        exit_code = cli.main([str(arg) for arg in args])
        captured = capsys.readouterr()
        return exit_code, captured.out.splitlines(), captured.err

    return run_command


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.replace("_", "-"), "--help"])
    assert "--save" in capsys.readouterr().out


def test_list_queries_prints_every_query(run):
    _, lines, _ = run("list-queries")
    assert [line.split(": ")[0] for line in lines] == list(QUERIES)


def test_report_prints_plain_lines_and_truncation_notice(run, tmp_path):
    path = write_lines(tmp_path / "book.txt", ["b a b c c c"])
    exit_code, lines, stderr = run("word-count-sorted", "--path", path, "--show", 2)
    assert (exit_code, lines) == (0, ["a: 1", "b: 2"])
    assert "first 2 rows" in stderr


def test_nested_settings_are_flattened_into_cli_options(run, odd_dir):
    ratings_path = f"{odd_dir}/ratings.parquet"
    catalog_path = f"{odd_dir}/movies.parquet"
    command = [
        "similar-items",
        "--ratings",
        ratings_path,
        "--catalog",
        catalog_path,
        "--item-id",
        400,
    ]
    assert run(*command, "--support", 59)[1][1].split("\t")[:2] == ["1", "401"]
    assert run(*command, "--support", 60)[1] == ["rank\titem_id\ttitle\tscore\tsupport"]


def test_load_delimited_parses_field_specs(spark, run, tmp_path):
    path = write_lines(tmp_path / "in.txt", ["x;7;never"])
    output = tmp_path / "out"
    field_args = ["--fields", "n:1:integer", "day:2:date?"]
    run(
        "load-delimited",
        "--path",
        path,
        "--output",
        output,
        "--separator",
        ";",
        *field_args,
    )
    assert collect_tuples(spark.read.parquet(str(output))) == [(1, "in.txt", 7, None)]


def test_query_result_is_saved_as_parquet(spark, run, small_dir, tmp_path):
    run("query", "top_items_named", "--data-dir", small_dir, "--save", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_raw_files_can_be_loaded_as_standard_tables(run, tmp_path):
    for command, table, lines in [
        ("load-ratings", "ratings", ["1\t7\t5\t0"]),
        ("load-listings", "movies", ["7|Old", "7|New||||0|1"]),
        ("load-lines", "graph_lines", ["1 2 3", "2 1"]),
    ]:
        path = write_lines(tmp_path / f"{table}.txt", lines)
        run(command, "--path", path, "--output", tmp_path / f"{table}.parquet")
    assert run("query", "top_items_per_genre", "--data-dir", tmp_path)[1][1:] == [
        "1\t1\t7\tNew\t1"
    ]
    assert run("query", "one_way_edges", "--data-dir", tmp_path)[1][1:] == ["1\t3\t1"]


def test_malformed_input_in_strict_mode_exits_with_error(run, tmp_path):
    path = write_lines(tmp_path / "people.csv", ["1,Ann,x,3"])
    exit_code, _, stderr = run("avg-friends-by-age", "--path", path, "--strict")
    assert exit_code == 1
    assert "from line 1" in stderr


def test_missing_input_exits_with_error(run, tmp_path):
    exit_code, _, stderr = run("word-count-raw", "--path", tmp_path / "missing.txt")
    assert exit_code == 1
    assert "missing.txt" in stderr
