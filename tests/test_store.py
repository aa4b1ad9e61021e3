"""Test that releases are published atomically and scratch data is written to the shared folder."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from chartmill import Store
from chartmill.files import exists
from chartmill.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize_with_metrics,
    create_scratch_folder,
    short_lived_scratch,
)
from chartmill.sources.store import StoreSnapshot
from tests.measuring import measure_task_metrics


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "a store")


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_new_store_has_no_tables(store):
    assert dict(store.current()) == {}
    with pytest.raises(KeyError, match="no table"):
        store.current()["anything"]


def test_release_replaces_written_tables_and_preserves_others(spark, store):
    with store.publish() as first:
        first.replace_all({"a": spark.range(2), "b": spark.range(3)})
    with store.publish() as second:
        second.replace("a", spark.range(5, 6))
    assert {name: ids(df) for name, df in store.current().items()} == {
        "a": [5],
        "b": [0, 1, 2],
    }
    assert ids(first["a"]) == [0, 1]


def test_failed_job_leaves_store_unchanged(spark, store):
    with store.publish() as draft:
        draft.replace("a", spark.range(2))
    with pytest.raises(Exception, match="broken"), store.publish() as draft:
        draft.replace("a", spark.range(9))
        draft.replace(
            "b", spark.range(1).selectExpr("int(raise_error('broken')) AS id")
        )
    assert {name: ids(df) for name, df in store.current().items()} == {"a": [0, 1]}


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.publish() as slow_writer:
        slow_writer.replace("a", spark.range(1))
        with store.publish() as fast_writer:
            fast_writer.replace("a", spark.range(2))
    assert ids(store.current()["a"]) == [0, 1]


def test_append_does_not_rewrite_existing_files(spark, store):
    with store.publish() as first:
        first.append("log", spark.range(2))
    with store.publish() as second:
        assert ids(second.append("log", spark.range(2, 3))) == [2]
    assert ids(store.current()["log"]) == [0, 1, 2]
    assert second.locations("log")[0] == first.locations("log")[0]


def test_partition_overwrite_replaces_or_drops_only_listed_partitions(spark, store):
    def make_df(*numbers):
        return spark.sql(
            f"SELECT id, int(id / 10) AS ten FROM explode(array{numbers}) AS t(id)"
        )

    with store.publish() as first:
        first.replace("a", make_df(1, 11, 21), "ten")
    with store.publish() as second:
        second.replace_parts("a", make_df(12, 31), ["ten=1", "ten=2", "ten=3"])
    assert ids(store.current()["a"]) == [1, 12, 31]
    assert second.partitions("a") == [0, 1, 3] and second.row_count("a") == 3
    assert second.locations("a")[0] == first.locations("a")[0]
    assert store.unused_folders() == first.locations("a")[1:]


def test_metrics_are_observed_during_write(spark, store, tmp_path):
    def write():
        with store.publish() as draft:
            draft.watch("a", {"total": F.sum("id")})
            draft.replace("a", spark.range(1000))
        _, metrics = materialize_with_metrics(spark.range(10), last=F.max("id"))
        assert (draft.observed["a"]["total"], metrics["last"]) == (499_500, 9)
        return store.current().row_counts(["a"])

    assert measure_task_metrics(spark, tmp_path, write).records_read == 1000 + 10 + 1
    assert store.current().row_counts(["a"]).collect() == [("a", 1000)]


def test_manifest_without_layouts_or_row_counts_is_readable(spark, store):
    with store.publish() as draft:
        draft.replace("a", spark.range(3).withColumn("ten", F.lit(0)), "ten")
    entry = draft.manifest()["tables"]["a"]
    del entry["layout"], entry["n_rows"]
    manifest = {
        "number": 1,
        "notes": {},
        "tables": {"a": {**entry, "partition_by": "ten"}},
    }
    snapshot = StoreSnapshot(spark, store.root, manifest)
    assert (snapshot.row_count("a"), snapshot["a"].first().ten) == (3, 0)


def test_superseded_folders_are_reported_but_not_removed(spark, store):
    with store.publish() as first:
        first.replace("a", spark.range(1))
    with store.publish() as second:
        second.replace("a", spark.range(1))
        assert store.unused_folders() == []
    (superseded,) = store.unused_folders()
    assert Path(*first.locations("a")).parent.samefile(superseded)


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    folder = create_scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.startswith(checkpoint_dir) and folder != create_scratch_folder(spark)


def test_short_lived_scratch_deletes_only_its_own_folders(spark):
    outer_folder = create_scratch_folder(spark)
    with short_lived_scratch():
        scoped_folder = create_scratch_folder(spark)
        assert exists(spark, scoped_folder)
    assert exists(spark, outer_folder) and not exists(spark, scoped_folder)


def test_cluster_without_checkpoint_dir_is_rejected():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(mock_spark)
