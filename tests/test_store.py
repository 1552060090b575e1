from pathlib import Path
from types import SimpleNamespace

import pytest

from studymart.sources.files import Folder
from studymart.sources.scratch import create_scratch_folder, get_scratch_root, stage
from studymart.sources.store import TableStore
from tests.support import collect_tuples


def ids(tables, name: str) -> list[int]:
    return sorted(row.id for row in tables[name].collect())


def list_data_files(store: TableStore) -> set[Path]:
    return set(Path(store.root.path).rglob("*.parquet"))


def test_tables_become_visible_atomically_on_publish(spark, store):
    draft = store.draft()
    draft.replace("a", spark.range(2))
    draft.replace("b", spark.range(3))
    assert ids(draft, "a") == [0, 1]
    assert list(store.read()) == []
    draft.publish()
    assert sorted(store.read()) == ["a", "b"]


def test_overwriting_table_from_itself_keeps_earlier_versions_readable(spark, store):
    with store.draft() as draft:
        draft.replace("a", spark.range(2))
    with store.draft() as draft:
        draft.replace("a", draft["a"].selectExpr("id + 10 AS id"))
    assert (ids(store.read(), "a"), ids(store.read(1), "a")) == ([10, 11], [0, 1])


def test_failed_draft_removes_only_its_own_files(spark, store):
    with store.draft() as draft:
        draft.replace("a", spark.range(2))
    files_before = list_data_files(store)
    with pytest.raises(RuntimeError), store.draft() as draft:
        draft.replace("a", spark.range(5))
        raise RuntimeError
    assert list_data_files(store) == files_before
    assert ids(store.read(), "a") == [0, 1]


def test_second_concurrent_writer_fails_to_publish(spark, store):
    first, second = store.draft(), store.draft()
    first.replace("a", spark.range(1))
    second.replace("a", spark.range(2))
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()
    assert ids(store.read(), "a") == [0]


def test_append_rejects_schema_mismatch(spark, store):
    draft = store.draft()
    draft.append("a", spark.range(1))
    with pytest.raises(ValueError, match="cannot append"):
        draft.append("a", spark.range(1).selectExpr("string(id) AS id"))


def test_batches_are_applied_exactly_once_per_feed(spark, store):
    def apply_batch(feed: str, batch_no: int) -> bool:
        return store.apply_once(
            feed, batch_no, lambda draft: draft.append("a", spark.range(1))
        )

    assert [
        apply_batch("x", 0),
        apply_batch("x", 1),
        apply_batch("x", 1),
        apply_batch("x", 0),
        apply_batch("y", 1),
    ] == [1, 1, 0, 0, 1]
    assert sorted(collect_tuples(store.read().with_batch_no("a"))) == [
        (0, 0),
        (0, 1),
        (0, 1),
    ]


def test_read_returns_latest_version(store):
    for version in range(1, 35):
        store.draft().publish()
        assert store.read().version == version


def test_staged_files_are_under_scratch_root_and_deleted_with_their_folder(spark):
    with create_scratch_folder(spark, "test") as folder:
        staged_df = stage(spark.range(3), folder=folder)
        assert all(
            get_scratch_root(spark).removeprefix("file:") in path
            for path in staged_df.inputFiles()
        )
    assert not folder.exists("")


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_change_suffix_renames_only_matching_files(spark, tmp_path):
    for name in ("a.txt", "b.txt.txt", "c.txt.gz", "_SUCCESS"):
        (tmp_path / name).write_text(name)
    Folder(spark, str(tmp_path)).change_suffix(".txt", ".log")
    renamed = {path.read_text(): path.name for path in tmp_path.iterdir()}
    assert renamed == {
        "a.txt": "a.log",
        "b.txt.txt": "b.txt.log",
        "c.txt.gz": "c.txt.gz",
        "_SUCCESS": "_SUCCESS",
    }
