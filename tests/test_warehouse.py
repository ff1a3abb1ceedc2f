"""Tests for warehouse tables and scratch directories."""

from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from feedloom.session import run_concurrently
from feedloom.sources import files, scratch
from feedloom.sources.warehouse import Table, TableSpec
from tests.support import make_df, collect_sorted_rows

SCHEMA = "id bigint, score bigint"
PLAIN_SPEC = TableSpec("plain", SCHEMA)


def test_unwritten_table_reads_as_empty(warehouse):
    assert not warehouse[PLAIN_SPEC].exists()
    assert warehouse[PLAIN_SPEC].read().columns == ["id", "score"]
    assert collect_sorted_rows(warehouse[PLAIN_SPEC].read()) == []


def test_labelled_write_is_idempotent(spark, warehouse):
    table = warehouse[PLAIN_SPEC]
    table.append(make_df(spark, [(1, 1)], SCHEMA), "monday")
    assert collect_sorted_rows(
        table.append(make_df(spark, [(2, 2)], SCHEMA), "monday")
    ) == [(1, 1)]
    table.append(make_df(spark, [(1, 1)], SCHEMA), "tuesday")
    assert collect_sorted_rows(table.read()) == [(1, 1), (1, 1)]
    with pytest.raises(ValueError, match="label"):
        table.append(table.read(), "../elsewhere")


def test_write_rejects_missing_column(spark, warehouse):
    with pytest.raises(ValueError, match="score"):
        warehouse[PLAIN_SPEC].append(spark.range(1))


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    before_df = warehouse[PLAIN_SPEC].replace(make_df(spark, [(1, 1)], SCHEMA))
    after_df = warehouse[PLAIN_SPEC].replace(
        before_df.withColumn("score", F.col("score") + 1)
    )
    assert (collect_sorted_rows(before_df), collect_sorted_rows(after_df)) == (
        [(1, 1)],
        [(1, 2)],
    )


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, warehouse):
    table = warehouse[PLAIN_SPEC]
    table.replace(make_df(spark, [(1, 1)], SCHEMA))
    with pytest.raises(Exception, match="midway"):
        table.replace(
            spark.range(8).selectExpr(
                "id", "if(id < 7, id, raise_error('midway')) AS score"
            ),
            "second",
        )
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    assert collect_sorted_rows(
        table.replace(make_df(spark, [(2, 2)], SCHEMA), "second")
    ) == [(2, 2)]


@pytest.mark.parametrize(("rule", "score"), [("newest", 3), ("max", 9), ("sum", 17)])
@pytest.mark.parametrize("write", ["append", "merge"])
def test_upsert_applies_conflict_rule(spark, warehouse, rule, score, write):
    table = warehouse[TableSpec("keyed", SCHEMA, key=("id",), on_conflict=rule)]
    for records in ([(1, 5), (2, 5)], [(1, 9), (3, 9)], [(1, 3)]):
        getattr(table, write)(make_df(spark, records, SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, score), (2, 5), (3, 9)]


def test_compaction_preserves_rows_labels_and_superseded_folders(spark, warehouse):
    spec = TableSpec(
        "keyed", SCHEMA, key=("id",), on_conflict="sum", partition_by=("id",)
    )
    for label in ("first", "second"):
        warehouse[spec].append(make_df(spark, [(1, 1)], SCHEMA), label)
    warehouse[spec].compact()
    warehouse[spec].append(make_df(spark, [(1, 1)], SCHEMA), "second")
    assert collect_sorted_rows(warehouse[spec].read()) == [(1, 2)]
    assert [
        Path(folder).exists() for folder in warehouse[spec].superseded_folders()
    ] == [True, True]


def test_concurrent_appends_are_all_committed(spark, warehouse):
    run_concurrently(
        spark,
        *(
            partial(warehouse[PLAIN_SPEC].append, make_df(spark, [(n, n)], SCHEMA))
            for n in range(8)
        ),
    )
    assert collect_sorted_rows(warehouse[PLAIN_SPEC].read()) == [
        (n, n) for n in range(8)
    ]


def interleave_with_rewrite(concurrent_job):
    """Patch `Table._write` to run `concurrent_job` between the read and write of the next full rewrite."""
    original_write = Table._write
    pending_jobs = [concurrent_job]

    def write_after_job(table, df, label, *rewrite_args):
        if rewrite_args and pending_jobs:
            pending_jobs.pop()()
        return original_write(table, df, label, *rewrite_args)

    return mock.patch.object(Table, "_write", write_after_job)


@pytest.mark.parametrize("meanwhile", ["append", "merge"])
@pytest.mark.parametrize("rewrite", ["compact", "merge", "rewrite"])
def test_writes_during_rewrite_are_applied_exactly_once(
    spark, warehouse, rewrite, meanwhile
):
    table = warehouse[TableSpec("keyed", SCHEMA, key=("id",), on_conflict="sum")]
    for _ in range(2):
        table.append(make_df(spark, [(1, 1)], SCHEMA))
    args_by_method = {
        "compact": [],
        "merge": [make_df(spark, [(1, 0)], SCHEMA)],
        "rewrite": [lambda df: df],
    }
    with interleave_with_rewrite(
        lambda: getattr(table, meanwhile)(make_df(spark, [(1, 10), (2, 10)], SCHEMA))
    ):
        getattr(table, rewrite)(*args_by_method[rewrite])
    assert collect_sorted_rows(table.read()) == [(1, 12), (2, 10)]


def test_compaction_does_not_restore_concurrently_replaced_rows(spark, warehouse):
    for n in range(2):
        warehouse[PLAIN_SPEC].append(make_df(spark, [(n, n)], SCHEMA))
    with interleave_with_rewrite(
        lambda: warehouse[PLAIN_SPEC].replace(make_df(spark, [(9, 9)], SCHEMA))
    ):
        warehouse[PLAIN_SPEC].compact()
    assert collect_sorted_rows(warehouse[PLAIN_SPEC].read()) == [(9, 9)]


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scoped_paths = scratch.materialize(outer_df).inputFiles()
        assert all(files.exists(spark, path) for path in scoped_paths)
    assert not any(files.exists(spark, path) for path in scoped_paths)
    assert all(
        scratch.ensure_checkpoint_dir(spark).removeprefix("file:") in path
        for path in scoped_paths
    )
    assert outer_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    spark_mock = mock.Mock()
    spark_mock.conf.get.return_value = (
        spark_mock.sparkContext.getCheckpointDir.return_value
    ) = None
    spark_mock.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(spark_mock)


@pytest.mark.parametrize("on_conflict", ["newest", "max"])
def test_large_change_set_is_not_broadcast_regardless_of_compressed_size(
    spark, warehouse, capsys, on_conflict
):
    table = warehouse[
        TableSpec(
            "pairs",
            "one bigint, other bigint, value bigint",
            ("one", "other"),
            on_conflict,
        )
    ]
    for value, count in ((1, 10), (2, 600_000)):
        table.append(
            spark.range(count).selectExpr(
                "id AS one", "id % 7 AS other", f"{value}L AS value"
            )
        )
    table.read().explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [(2, 600_000)]
    assert table.has_many_changes()
    table.compact()
    assert not table.has_many_changes()
