"""Tests that stored tables survive failed writes, merge idempotently and delete only their own files."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import PySparkException

from tests.comparison import assert_rows_equal
from voltscope.operators.summaries import sum_by
from voltscope.sources.stored import MergedTable, StoredTable, open_table


def test_failed_write_preserves_previous_version(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path))
    stored.replace(spark.range(3))

    with pytest.raises(PySparkException):
        stored.replace(
            spark.range(99).selectExpr("IF(id < 98, id, raise_error('stop')) AS id")
        )

    assert_rows_equal(stored.read(), [(0,), (1,), (2,)])
    assert_rows_equal(stored.replace(stored.read().where("id > 0")), [(1,), (2,)])


def test_files_without_commit_marker_are_ignored(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path))

    def write_then_fail(path):
        spark.range(3).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        stored.folder.replace(write_then_fail)

    assert not stored.exists() and len(stored.folder.unused()) == 1
    with pytest.raises(FileNotFoundError):
        stored.read()


def test_cleanup_removes_only_versions_from_same_run(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep")
    StoredTable(spark, str(tmp_path)).replace(spark.range(1))

    later_run = StoredTable(spark, str(tmp_path))
    for size in range(2, 6):
        later_run.replace(spark.range(size))

    assert sorted(version.last for version in later_run.folder.unused()) == [0, 3]
    assert unrelated_file.exists() and later_run.read().count() == 5


def test_replace_updates_catalog_table(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path / "it's 100% new"), "default.followed")

    for size in (2, 0, 4):
        stored.replace(spark.range(size))
        assert open_table(spark, "followed").count() == size
    assert open_table(spark, stored.folder.path).count() == 4


def test_replace_updates_catalog_schema(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path), "widened")

    stored.replace(spark.range(1))
    stored.replace(spark.range(1).selectExpr("'a' AS name", "id"))

    assert_rows_equal(spark.table("widened"), [("a", 0)])


def test_replace_recovers_catalog_table_with_missing_location(spark, tmp_path):
    spark.sql(
        f"CREATE TABLE orphaned (id bigint) USING parquet LOCATION '{tmp_path}/gone'"
    )

    StoredTable(spark, str(tmp_path / "new"), "orphaned").replace(spark.range(2))

    assert spark.table("orphaned").count() == 2


def test_replace_does_not_overwrite_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("someone_elses")

    with pytest.raises(ValueError, match="not an external table"):
        StoredTable(spark, str(tmp_path), "someone_elses").replace(spark.range(1))

    assert spark.table("someone_elses").count() == 3


@pytest.mark.parametrize(
    ("defer", "spans"), [(False, [(0, 6)]), (True, [(0, 3), (4, 5), (6, 6)])]
)
def test_merge_is_idempotent_per_batch_id(spark, table, tmp_path, defer, spans):
    def reopen_table():
        return MergedTable(spark, str(tmp_path), partial(sum_by, keys=["key"]), defer)

    for batch_id in range(7):
        update_df = table([(batch_id % 2, 1)], "key int, n bigint")
        assert reopen_table().merge(update_df, batch_id)
        assert not reopen_table().merge(update_df, batch_id)

    assert_rows_equal(reopen_table().read(), [(0, 4), (1, 3)])
    assert [
        (version.first, version.last) for version in reopen_table().folder.current()
    ] == spans
