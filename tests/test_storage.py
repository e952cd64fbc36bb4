"""Tests for keyed tables, index storage and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests.support import assert_same_rows, table, make_texts_df
from tillhouse.models.embedders import HashingEmbedder
from tillhouse.plans.indexes import replace_index
from tillhouse.sources import files
from tillhouse.sources.indexes import load_index
from tillhouse.sources.keyed import DELETED_COL, KeyedTable, LoadId, read_keyed_table
from tillhouse.sources.scratch import materialize, create_scratch_dir, scratch_scope
from tillhouse.sources.tables import append_table, overwrite_table, read_table
from tillhouse.sources.versions import VersionLog

CHANGE_SCHEMA = f"key string, value int, {DELETED_COL} boolean"


def test_append_does_not_commit_leftover_files_from_killed_job(spark, folder):
    spark.range(5).write.parquet(
        f"{folder}/_temporary/0/task_202403010000_0001_m_000000"
    )
    append_table(spark.range(1), folder)
    assert_same_rows(read_table(spark, folder), [(0,)])


def test_version_log_finds_latest_version_at_any_log_length(spark, folder):
    for version in range(10):
        log = VersionLog(spark, folder)
        assert (log.count, log.current) == (
            version,
            {"n": version - 1} if version else None,
        )
        log.publish({"n": version})


def test_version_log_rejects_second_concurrent_writer(spark, folder):
    first_writer = VersionLog(spark, folder)
    second_writer = VersionLog(spark, folder)
    first_writer.publish({"by": "one"})
    with pytest.raises(FileExistsError):
        second_writer.publish({"by": "other"})
    assert VersionLog(spark, folder).current == {"by": "one"}


def test_upserts_and_deletes_match_dict_semantics_across_compaction(spark, folder):
    batches = [
        [("a", 1, False), (None, 2, False), ("b", 3, False)],
        [(None, 4, None), ("b", None, True)],
        [("c", 5, False), ("never there", None, True)],
        [("b", 6, False), ("a", None, True)],
        [],
    ]
    expected = {}
    for changes in batches:
        KeyedTable(spark, folder, ["key"], max_folders=2).upsert(
            table(spark, changes, CHANGE_SCHEMA)
        )
        expected |= {key: value for key, value, _ in changes}
        live_rows = [
            (key, value) for key, value in expected.items() if value is not None
        ]
        assert_same_rows(read_keyed_table(spark, folder), live_rows)
        assert len(VersionLog(spark, folder).current["folders"]) <= 2


def test_compaction_skips_large_base_folder(spark, folder):
    keyed_table = KeyedTable(spark, folder, ["key"], max_folders=3)
    keyed_table.replace(
        spark.range(20_000).selectExpr("string(id) AS key", "1 AS value")
    )
    [base_folder] = VersionLog(spark, folder).current["folders"]
    for key in "0123":
        keyed_table.upsert(table(spark, [(key, None, True)], CHANGE_SCHEMA))
    folders = VersionLog(spark, folder).current["folders"]
    assert folders[0] == base_folder and len(folders) <= 3
    assert keyed_table.read().count() == 19_996


def test_retired_folders_are_unreferenced_by_recent_versions(spark, folder):
    log, folder_names = VersionLog(spark, folder), []
    for _ in range(4):
        folder_names.append(log.new_folder())
        log.publish({"folders": [folder_names[0], folder_names[-1]]})
    for name in [*folder_names, log.new_folder()]:
        Path(log.locate(name)).mkdir()
    assert log.retired_folders(keep=2) == [log.locate(folder_names[1])]


def test_failed_upsert_commits_neither_rows_nor_load_id(spark, folder):
    changes_df = table(spark, [("a", 1, False)], CHANGE_SCHEMA)
    KeyedTable(spark, folder, ["key"]).upsert(changes_df, LoadId("feed", 0))
    failing_df = spark.range(1).select(
        raise_error(lit("lost")).cast("string").alias("key")
    )
    with pytest.raises(PySparkException):
        KeyedTable(spark, folder, ["key"]).upsert(failing_df, LoadId("feed", 1))

    keyed_table = KeyedTable(spark, folder, ["key"])
    load_ids = LoadId("feed", 0), LoadId("feed", 1), LoadId("other", 0)
    assert [keyed_table.has_applied(load_id) for load_id in load_ids] == [
        True,
        False,
        False,
    ]
    assert_same_rows(keyed_table.read(), [("a", 1)])


def test_missing_tables_and_indexes_raise(spark, folder):
    with pytest.raises(FileNotFoundError):
        read_keyed_table(spark, folder)
    with pytest.raises(FileNotFoundError):
        load_index(spark, folder)


def test_load_index_raises_on_missing_data_file(spark, folder):
    file, *_ = replace_index(
        make_texts_df(spark, {1: "a", 2: "b"}), folder
    ).entries.inputFiles()
    Path(file.removeprefix("file:")).unlink()
    with pytest.raises(OSError, match="damaged"):
        load_index(spark, folder)


def test_index_records_embedding_model_and_rejects_mismatch(spark, folder):
    index = replace_index(make_texts_df(spark, {1: "a"}), folder)
    assert (index.model, index.dimension) == (HashingEmbedder.name, 256)
    with pytest.raises(ValueError, match="embedded by"):
        load_index(spark, folder, "another-model")


def test_overwrite_table_rejects_index_path(spark, folder):
    replace_index(make_texts_df(spark, {1: "a"}), folder)
    with pytest.raises(ValueError, match="an index"):
        overwrite_table(spark.range(1), folder)


def test_replace_index_preserves_snapshot_for_existing_readers(spark, folder):
    old_index = replace_index(make_texts_df(spark, {1: "old", 2: "gone"}), folder)
    replace_index(make_texts_df(spark, {1: "new", 3: None}), folder)
    assert_same_rows(load_index(spark, folder).entries.drop("embedding"), [(1, "new")])
    assert_same_rows(old_index.entries.drop("embedding"), [(1, "old"), (2, "gone")])


def test_materialize_writes_to_session_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(file.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_scratch_scope_removes_only_its_own_dirs(spark):
    before_dir = create_scratch_dir(spark)
    with scratch_scope():
        scoped_dir = create_scratch_dir(spark)
    after_dir = create_scratch_dir(spark)
    assert [
        files.exists(spark, path) for path in (before_dir, scoped_dir, after_dir)
    ] == [True, False, True]


def test_create_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
