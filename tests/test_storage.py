"""Test versioned tables, keyed tables and the shared scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, xxhash64

from cinetally.jobs.streams import list_superseded
from cinetally.storage import files, keyed, scratch
from cinetally.storage.versioned import KeyedAppendOnlyTable, VersionedTable, sum_by_key
from tests.helpers import (
    SimulatedJobFailure,
    get_final_plan,
    create_df,
    stop_before_commit,
    collect_tuples,
)


def counts(spark, **counts_by_key):
    return create_df(
        spark, list(counts_by_key.items()), "key string, n bigint"
    ).coalesce(1)


def create_sum_table(spark, path, **options):
    return VersionedTable(spark, str(path), lambda df: sum_by_key(df, "key"), **options)


def test_append_is_idempotent_and_earlier_versions_remain_readable(spark, tmp_path):
    table = create_sum_table(spark, tmp_path)
    table.append(counts(spark, a=1), 0)
    table.append(counts(spark, a=2, b=5), 1)
    create_sum_table(spark, tmp_path).append(counts(spark, a=2, b=5), 1)
    assert dict(collect_tuples(table.read())) == {"a": 3, "b": 5}
    assert dict(collect_tuples(table.read(0))) == {"a": 1}


def test_uncommitted_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = create_sum_table(spark, tmp_path)
    table.append(counts(spark, a=1), 0)
    with stop_before_commit(str(tmp_path)), pytest.raises(SimulatedJobFailure):
        table.append(counts(spark, a=10), 1)
    assert collect_tuples(table.read()) == [("a", 1)]
    table.append(counts(spark, a=10), 1)
    assert collect_tuples(table.read()) == [("a", 11)]


def test_compaction_preserves_data_and_directories_from_previous_runs(spark, tmp_path):
    create_sum_table(spark, tmp_path).append(counts(spark, a=1), 0)
    (previous_run_dir,) = tmp_path.iterdir()
    table = create_sum_table(spark, tmp_path, compact_after=2)
    for version in range(1, 12):
        table.append(counts(spark, a=1), version)
    assert collect_tuples(table.read()) == [("a", 12)]
    assert collect_tuples(table.read(10)) == [("a", 11)]
    assert previous_run_dir.exists()
    assert len(list(tmp_path.iterdir())) <= 7


def test_reading_missing_table_raises(spark, tmp_path):
    table = create_sum_table(spark, tmp_path / "missing")
    assert table.latest_version() is None
    with pytest.raises(FileNotFoundError):
        table.read()


def test_superseded_directories_are_listed_but_not_deleted(spark, tmp_path):
    for version in range(3):
        create_sum_table(spark, tmp_path).replace(counts(spark, a=version), version)
    oldest_dir, _, _ = sorted(map(str, tmp_path.iterdir()))
    assert collect_tuples(list_superseded(spark, str(tmp_path))) == [(oldest_dir,)]


def test_bucket_count_scales_with_row_count():
    assert [keyed.buckets_for(row_count) for row_count in (0, 10**9, 10**15)] == [
        8,
        256,
        65_536,
    ]


def test_key_lookup_reads_only_matching_bucket(spark, tmp_path):
    path = str(tmp_path / "table")
    df = spark.range(200).select((col("id") % 20).alias("key"), "id")
    assert keyed.write(df, path, "key", bucket_count=4).count() == 200
    target_bucket = spark.read.parquet(path).filter("key = 7").first().bucket
    for part_file in (tmp_path / "table").glob("*/*/*.parquet"):
        # Corrupt the other buckets so reading them fails. Bucket 0 is needed for schema inference.
        if part_file.parent.name not in ("bucket=0", f"bucket={target_bucket}"):
            part_file.write_bytes(b"ruined")
    assert sorted(collect_tuples(keyed.read_by_key(spark, path, "key", 7))) == [
        (7, n) for n in range(7, 200, 20)
    ]


def test_dynamic_partition_pruning_across_versions_with_different_bucket_counts(
    spark, tmp_path, monkeypatch
):
    history = KeyedAppendOnlyTable(spark, str(tmp_path), "key bigint, id bigint", "key")
    for version, (row_count, bucket_count) in enumerate([(100, 8), (0, 8), (200, 32)]):
        monkeypatch.setattr(
            keyed, "buckets_for", lambda _, bucket_count=bucket_count: bucket_count
        )
        history.append(
            spark.range(row_count).selectExpr("id % 50 AS key", "id"), version
        )
    keys_df = scratch.checkpoint(create_df(spark, [(7,), (7,)], "key bigint"))
    key_hash = keys_df.select(xxhash64("key")).first()[0]
    target_partitions = [
        (f"bucket_count={count}", f"bucket={key_hash % count}") for count in (8, 32)
    ]
    for part_file in tmp_path.rglob("*.parquet"):
        # Deliberately corrupt the partitions that should be pruned so reading them fails.
        if part_file.parts[-3:-1] not in target_partitions:
            part_file.write_bytes(b"ruined")
    assert "dynamicpruning" in get_final_plan(history.read_buckets(keys_df))
    for version, expected in {-1: [], 1: [7, 57], 2: [7, 7, 57, 57, 107, 157]}.items():
        rows = collect_tuples(history.read_buckets(keys_df, version))
        assert sorted(row_id for key, row_id in rows if key == 7) == expected


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch.new_scratch_path(spark, "x").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_workspace_deletes_only_its_own_tables(spark):
    external_df = scratch.store(spark.range(3))
    with scratch.Workspace(spark) as workspace:
        workspace_df, count = workspace.store_counted(spark.range(5))
        workspace_files = workspace_df.inputFiles()
        assert count == workspace_df.count() == 5
    assert not any(files.exists(spark, path) for path in workspace_files)
    assert external_df.count() == 3


def test_bucketed_table_aggregates_without_shuffle_and_session_state_is_restored(spark):
    initial_state = spark.catalog.listTables(), spark.conf.get(
        scratch._SHUFFLE_CLEANUP_CONF
    )
    with scratch.Workspace(spark) as workspace:
        bucketed_df = workspace.store_bucketed(
            spark.range(50).selectExpr("id % 5 AS key"), "key", 3
        )
        assert "Exchange" not in get_final_plan(bucketed_df.groupBy("key").count())
        assert sorted(collect_tuples(bucketed_df.groupBy("key").count())) == [
            (key, 10) for key in range(5)
        ]
    assert (
        spark.catalog.listTables(),
        spark.conf.get(scratch._SHUFFLE_CLEANUP_CONF),
    ) == initial_state
