"""Tests for warehouse commits, compaction and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from radiocov.plans.compaction import compact, get_storage_by_day
from radiocov.sources.dated import Table
from radiocov.sources.filesystem import Folder, create_folder_atomically
from radiocov.sources.scratch import job_scratch, materialize, scratch_root
from radiocov.sources.series import find_first_free_index
from radiocov.sources.warehouse import CommitConflictError, Update, Warehouse
from tests.builders import frame
from tests.compare import rows

NOTES_TABLE = Table("notes", {"made": "date", "value": "int"}, "made")
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


def notes(*records):
    return frame("made date, value int", records)


def test_unwritten_table_reads_as_empty_with_schema(warehouse):
    assert warehouse.read(NOTES_TABLE).dtypes == [("made", "date"), ("value", "int")]
    assert warehouse.read(NOTES_TABLE).isEmpty()


def test_appends_accumulate_and_reads_prune_partitions(warehouse):
    for value in range(5):
        warehouse.append(NOTES_TABLE, notes((FIRST, value), (SECOND, 9), (None, 7)))
    assert rows(warehouse.read(NOTES_TABLE, [FIRST]), "value") == [
        (value,) for value in range(5)
    ]
    assert all(
        "day=2024-01-01" in path
        for path in warehouse.read(NOTES_TABLE, [FIRST]).inputFiles()
    )
    assert rows(warehouse.read(NOTES_TABLE, ["undated"])) == [(None, 7)] * 5


def test_reader_keeps_snapshot_during_partition_overwrite(warehouse):
    warehouse.append(NOTES_TABLE, notes((FIRST, 1)))
    snapshot_df = warehouse.read(NOTES_TABLE)
    old_folders = warehouse.folders(NOTES_TABLE)
    with warehouse.update() as update:
        update.write(NOTES_TABLE, notes((FIRST, 2)), replacing=[FIRST])
        assert rows(warehouse.read(NOTES_TABLE)) == [(FIRST, 1)]
    assert rows(warehouse.read(NOTES_TABLE)) == [(FIRST, 2)]
    assert rows(snapshot_df) == [(FIRST, 1)]
    assert warehouse.unlisted_folders(NOTES_TABLE) == old_folders


def test_partition_overwrite_preserves_concurrent_appends(warehouse):
    warehouse.append(NOTES_TABLE, notes((FIRST, 1)))
    with warehouse.update() as update:
        doubled_df = update.read(NOTES_TABLE, [FIRST]).selectExpr(
            "made", "2 * value AS value"
        )
        warehouse.append(NOTES_TABLE, notes((FIRST, 3), (SECOND, 4)))
        update.write(NOTES_TABLE, doubled_df, replacing=[FIRST])
        warehouse.append(NOTES_TABLE, notes((FIRST, 5)))
    assert rows(warehouse.read(NOTES_TABLE)) == [
        (FIRST, 2),
        (FIRST, 3),
        (FIRST, 5),
        (SECOND, 4),
    ]


def test_named_update_commits_exactly_once_across_retries(warehouse):
    def attempt_update(value: int, divisor: int) -> None:
        with warehouse.update("batch-1") as update:
            update.write(NOTES_TABLE, notes((FIRST, value)))
            value /= divisor

    with pytest.raises(ZeroDivisionError):
        attempt_update(1, divisor=0)
    assert not warehouse.has_commit("batch-1")
    attempt_update(2, divisor=1)
    with pytest.raises(FileExistsError):
        attempt_update(3, divisor=1)
    assert rows(warehouse.read(NOTES_TABLE)) == [(FIRST, 2)]


def test_compaction_preserves_in_flight_append(warehouse):
    warehouse.append(NOTES_TABLE, notes((FIRST, 1)))
    with warehouse.update() as update:
        update.write(NOTES_TABLE, notes((FIRST, 2)))
        warehouse.append(NOTES_TABLE, notes((FIRST, 3)))
        assert compact(warehouse, NOTES_TABLE) == ["2024-01-01"]
    for reader in (warehouse, Warehouse(warehouse.spark, warehouse.root)):
        assert rows(reader.read(NOTES_TABLE), "value") == [(1,), (2,), (3,)]


@pytest.mark.parametrize("stored", [[], [(FIRST, 1)]], ids=["new day", "old day"])
def test_concurrent_overwrites_reject_later_commit(warehouse, meanwhile, stored):
    def overwrite_partition(value: int) -> None:
        with warehouse.update() as update:
            update.write(NOTES_TABLE, notes((FIRST, value)), replacing=[FIRST])

    warehouse.append(NOTES_TABLE, notes(*stored))
    meanwhile(lambda: overwrite_partition(2))
    with pytest.raises(CommitConflictError):
        overwrite_partition(3)
    assert rows(warehouse.read(NOTES_TABLE), "value") == [(2,)]


def test_commit_lists_only_its_own_folders(warehouse):
    for day in range(1, 5):
        warehouse.append(NOTES_TABLE, notes((date(2024, 1, day), day)))
    warehouse.append(NOTES_TABLE, notes())
    commit_files = Path(warehouse.root).glob("commits/*/*.json")
    assert [len(path.read_text().splitlines()) for path in commit_files] == [1] * 4


def test_find_first_free_index_uses_logarithmic_probe_count():
    for end in (*range(20), 10**6):
        probes = []
        assert (
            find_first_free_index(lambda index: probes.append(index) or index < end)
            == end
        )
        assert len(probes) <= 2 * end.bit_length() + 1
    assert find_first_free_index(lambda index: index < 9, start=9) == 9


def test_only_one_concurrent_move_to_same_target_succeeds(spark, tmp_path, monkeypatch):
    for name in ("_first", "_second"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "winner").write_text(name)
    root = Folder(spark, tmp_path)
    original_exists = Folder.exists
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda self, name="": name != "won" and original_exists(self, name),
    )
    root.move_in(f"{tmp_path}/_first", "won")
    with pytest.raises(FileExistsError):
        root.move_in(f"{tmp_path}/_second", "won")
    assert (tmp_path / "won/winner").read_text() == "_first"


def test_compaction_preserves_duplicates_and_recovers_from_failed_commit(
    warehouse, monkeypatch
):
    def count_files_by_day():
        storage_by_day = get_storage_by_day(warehouse, NOTES_TABLE)
        return {day: count for day, (count, _) in storage_by_day.items()}

    for _ in range(6):
        warehouse.append(NOTES_TABLE, notes(*[(FIRST, 1)] * 20, (FIRST, None)))
    warehouse.append(NOTES_TABLE, notes((SECOND, 2)))
    expected_rows = rows(warehouse.read(NOTES_TABLE))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Update, "_publish", lambda update: 1 / 0)
        compact(warehouse, NOTES_TABLE)
    assert count_files_by_day() == {"2024-01-01": 6, "2024-01-02": 1}

    _, size_bytes = get_storage_by_day(warehouse, NOTES_TABLE)["2024-01-01"]
    assert compact(warehouse, NOTES_TABLE, target_file_bytes=size_bytes // 2 + 1) == [
        "2024-01-01"
    ]
    assert count_files_by_day()["2024-01-01"] == 2
    assert compact(warehouse, NOTES_TABLE) == ["2024-01-01"]
    assert compact(warehouse, NOTES_TABLE) == []
    assert count_files_by_day() == {"2024-01-01": 1, "2024-01-02": 1}
    assert rows(warehouse.read(NOTES_TABLE)) == expected_rows


def test_folder_creation_is_atomic_and_never_overwrites(spark, tmp_path):
    target = tmp_path / "out"
    with pytest.raises(ZeroDivisionError), create_folder_atomically(
        spark, target
    ) as temp_dir:
        spark.range(1).write.csv(temp_dir)
        raise ZeroDivisionError
    assert not list(tmp_path.iterdir())
    with create_folder_atomically(spark, target) as temp_dir:
        spark.range(1).write.csv(temp_dir)
        assert not target.exists()
    with pytest.raises(FileExistsError), create_folder_atomically(spark, target):
        pass
    assert spark.read.csv(str(target)).count() == 1


def test_job_scratch_cleans_up_materialized_data(spark, scratch_folder):
    with job_scratch(spark):
        assert materialize(spark.range(3)).count() == 3 and list(
            scratch_folder.iterdir()
        )
    assert not list(scratch_folder.iterdir())


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch_root(make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:/ckpt/"}))
        == "hdfs:/ckpt"
    )
    assert scratch_root(make_fake_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(make_fake_session("yarn", {}))
