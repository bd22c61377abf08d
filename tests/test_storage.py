"""Test that persisted tables tolerate interrupted writes and replayed batches."""

from types import SimpleNamespace

import pytest

from offerlens.sources import filesystem, scratch
from offerlens.sources.incremental import AppendTable, KeyedTable
from offerlens.sources.stages import read_stage, write_stage
from tests.helpers import make_df, collect_tuples

SCHEMA = "key string, value int"


def test_write_stage_overwrites_existing_stage(spark, tmp_path):
    write_stage(spark.range(5), tmp_path / "stage")
    write_stage(spark.range(2), tmp_path / "stage")
    assert read_stage(spark, tmp_path / "stage").count() == 2


def test_missing_or_incomplete_stage_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="missing"):
        read_stage(spark, tmp_path / "stage")
    (tmp_path / "stage").mkdir()
    with pytest.raises(FileNotFoundError, match="incomplete"):
        read_stage(spark, tmp_path / "stage")


def make_fake_cluster_session(master, conf):
    """Return a stub SparkSession with the given cluster master and configuration."""
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session(
        "yarn", {scratch.CHECKPOINT_DIR_CONF: "hdfs://cluster/shared/"}
    )
    assert scratch.make_scratch_path(session, "x").startswith(
        "hdfs://cluster/shared/offerlens-x-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_fake_cluster_session(master, {}))


def test_append_is_idempotent_and_ignores_partial_writes(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    (tmp_path / "batch_0_stopped").mkdir()
    (tmp_path / "batch_0_stopped" / "part.parquet").write_text("made up: half a file")
    assert table.read().isEmpty()
    for batch_id in (0, 0, 1):
        table.append(batch_id, make_df(spark, [("a", batch_id)], SCHEMA))
    assert sorted(collect_tuples(table.read())) == [("a", 0), ("a", 1)]
    assert collect_tuples(table.read(since=1)) == [("a", 1)]


def test_keyed_table_applies_changes_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("key",), max_pending=2)
    states = [
        {"a": 1, "b": 2, None: 3},
        {"a": None, None: 3, "c": 4},
        {"a": None, "b": 5, None: 6},
        {"b": 5, "d": 7},
        {},
    ]
    for batch_id, state in enumerate(states):
        table.replace(
            batch_id, table.read(), make_df(spark, list(state.items()), SCHEMA)
        )
        rows = collect_tuples(table.read())
        assert dict(rows) == state and len(rows) == len(state)
    assert len(list((tmp_path / "snapshots").iterdir())) == 2


def test_keyed_table_skips_replayed_and_rejects_out_of_order_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("key",))
    table.merge(-1, make_df(spark, [("a", 1), ("b", 1)], SCHEMA))
    table.merge(5, make_df(spark, [("b", 2)], SCHEMA))
    table.merge(-1, make_df(spark, [("b", 3)], SCHEMA))
    assert sorted(collect_tuples(table.read())) == [("a", 1), ("b", 2)]
    with pytest.raises(ValueError, match="cannot follow"):
        table.merge(4, make_df(spark, [], SCHEMA))


def test_clean_up_retains_active_files_and_files_from_other_writers(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), SCHEMA, ("key",)).merge(
        0, make_df(spark, [("a", 0)], SCHEMA)
    )
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("key",), max_pending=1)
    for batch_id in range(1, 6):
        table.merge(batch_id, make_df(spark, [("b", batch_id)], SCHEMA))
        table.clean_up()
    snapshot_ids, change_ids = (
        sorted(int(path.name.split("_")[1]) for path in (tmp_path / subdir).iterdir())
        for subdir in ("snapshots", "changes")
    )
    other_writer_snapshot_id, latest_snapshot_id = snapshot_ids
    assert other_writer_snapshot_id == 0 and change_ids == list(
        range(latest_snapshot_id + 1, 6)
    )
    assert sorted(collect_tuples(table.read())) == [("a", 0), ("b", 5)]


def test_workspace_is_deleted_on_context_exit(spark):
    with scratch.Workspace(spark, "test") as workspace:
        (file,) = workspace.store(spark.range(3).coalesce(1)).inputFiles()
        assert filesystem.exists(spark, file)
    assert not filesystem.exists(spark, file)
    assert filesystem.exists(spark, scratch.get_checkpoint_dir(spark))
