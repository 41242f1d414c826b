"""Test data builders and assertion helpers."""

import io
import re
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinetally.sources.tables import SCHEMAS
from cinetally.storage import files


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples, padding any missing trailing fields with nulls."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_ratings_df(spark, rows):
    """Create a ratings DataFrame from ``(user_id, item_id, rating[, rated_at])`` tuples."""
    return create_df(spark, rows, SCHEMAS["ratings"])


def create_lines_df(spark, lines):
    """Create a DataFrame of lines numbered from 1."""
    return create_df(spark, list(enumerate(lines, 1)), "line_no bigint, line string")


def collect_tuples(df):
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def solve_least_squares(observations, regularization):
    """Return the regularized least-squares solution for ``(fixed factor vector, rating)`` pairs."""
    factors, ratings = map(np.array, zip(*observations))
    ridge = regularization * len(ratings) * np.eye(factors.shape[1])
    return np.linalg.solve(factors.T @ factors + ridge, factors.T @ ratings)


def write_lines(path, lines):
    """Write a text file and return its path as a string."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(output_dir):
    """Read the lines of a directory's part files in file name order."""
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        line
        for path in part_files
        for line in path.read_text(encoding="utf-8").splitlines()
    ]


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_max_shuffle_rows(df):
    """Execute a DataFrame and return its largest shuffle's row count, to 3 significant digits."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    row_counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue())
    return max(map(float, row_counts))


def with_read_counter(df, accumulator):
    """Return the same rows, incrementing ``accumulator`` each time a row is read."""

    def count_read():
        accumulator.add(1)
        return True

    return df.where(udf(count_read, "boolean").asNondeterministic()())


@contextmanager
def settings(spark, values):
    """Override session config values for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_commit(path_part):
    """Fail a job between writing data and its commit marker, if the path contains ``path_part``."""
    original_touch = files.touch

    def touch_or_fail(spark, path):
        if path_part in path:
            raise SimulatedJobFailure(path)
        original_touch(spark, path)

    with mock.patch.object(files, "touch", touch_or_fail):
        yield


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the standard tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(source)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_sql_as_tuples(data_dir, statement):
    """Return the result of :func:`run_sql` as a list of tuples."""
    return [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert len(actual) == len(expected)
    for name in actual.schema.names:
        actual_column = actual[name]
        expected_column = expected[name]
        if pa.types.is_floating(actual_column.type):
            assert actual_column.is_null().equals(expected_column.is_null()), name
            np.testing.assert_allclose(
                actual_column, expected_column, rtol=1e-9, atol=2e-9, err_msg=name
            )
        else:
            assert actual_column.equals(expected_column), name


def _normalize_table(table):
    """Cast timestamps to UTC and lists to strings, then sort by non-float columns first.

    A list's element type is appended to its column name so that it is still compared.
    """
    columns = {}
    for name, column in zip(table.schema.names, table.columns):
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us", "UTC"))
        elif pa.types.is_list(column.type):
            name = f"{name}: list of {column.type.value_type}"
            column = pc.binary_join(column.cast(pa.list_(pa.string())), ",")
        columns[name] = column
    sort_columns = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_columns])
