"""Tests for stored tables and scratch directories."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparison import sorted_rows
from tocsin.sources import scratch
from tocsin.sources.records import local_table
from tocsin.sources.store import StoredTable, read_stored


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path))


@pytest.fixture
def stored(spark, tmp_path):
    return lambda: sorted_rows(read_stored(spark, str(tmp_path)))


@pytest.fixture
def pairs(spark):
    return lambda *rows: local_table(spark, rows, "key string, value int")


def test_replace_preserves_reader_snapshots_and_unrelated_files(
    table, stored, pairs, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    table.replace(pairs(("a", 1)))
    snapshot_df = table.read()
    table.replace(pairs(("b", 2)))
    assert (stored(), sorted_rows(snapshot_df)) == ([("b", 2)], [("a", 1)])
    assert (tmp_path / "notes.txt").read_text() == "kept"
    table.replace(pairs())
    assert stored() == []


def test_append_is_idempotent_per_load_id_across_writers(
    spark, table, stored, pairs, tmp_path
):
    table.append(pairs(("a", 1), ("a", 1)), "first")
    table.append(pairs(("b", 2)), "second")
    StoredTable(spark, str(tmp_path)).append(pairs(("a", 1), ("a", 1)), "first")
    assert stored() == [("a", 1), ("a", 1), ("b", 2)]
    assert sorted_rows(table.read(last_writes=1)) == [("b", 2)]


def test_upsert_keeps_latest_value_before_and_after_compaction(table, stored, pairs):
    expected = {}
    for value, keys in enumerate(
        [["a", None], ["b", None], ["b", "c"], [None], [], ["a"], ["a"]]
    ):
        table.upsert(pairs(*[(key, value) for key in keys]), ["key"], max_pending=2)
        expected |= dict.fromkeys(keys, value)
        assert stored() == sorted(expected.items(), key=lambda item: item[0] or "")


def test_compaction_rewrites_only_changed_partitions(table, stored, pairs):
    def upsert(*rows):
        table.upsert(pairs(*rows), ["key"], partition=F.length("key"), max_pending=1)
        return set(table.folders())

    paths_before = upsert(("a", 0), ("bb", 0), ("cc", 0), ("ddd", 0))
    upsert(("bb", 1))
    paths_after = upsert(("eeee", 2))
    assert stored() == [("a", 0), ("bb", 1), ("cc", 0), ("ddd", 0), ("eeee", 2)]
    assert sorted(path[-1] for path in paths_after & paths_before) == ["1", "3"]
    assert sorted(path[-1] for path in paths_after - paths_before) == ["2", "4"]


def test_compaction_keeps_only_metadata_common_to_all_writes(table, pairs):
    for model in ("old", "new"):
        table.upsert(
            pairs((model, 0)), ["key"], max_pending=0, note={"model": model, "by": "us"}
        )
    assert table.notes() == [{"by": "us"}]


def test_failed_write_leaves_table_unchanged(spark, table, stored, pairs):
    table.replace(pairs(("a", 1)))
    partially_failing_df = spark.range(0, 4, 1, 4).select(
        F.lit("b").alias("key"), F.expr("IF(id = 3, raise_error('lost'), 2) AS value")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(partially_failing_df, "load")
    assert stored() == [("a", 1)]
    table.replace(pairs(("b", 2)), "load")
    assert stored() == [("b", 2)]


def test_append_rejects_path_traversal_in_load_id(table, pairs):
    with pytest.raises(ValueError, match="load id"):
        table.append(pairs(), "../elsewhere")


def test_read_raises_on_missing_table(table):
    with pytest.raises(FileNotFoundError, match="No table"):
        table.read()


def make_stub_session(master, conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_location_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch.scratch_location(session, "spool").startswith(
        "hdfs:///shared/spool-"
    )


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert scratch.shared_folder(make_stub_session("local[2]", {}))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_stub_session("yarn", {}))
