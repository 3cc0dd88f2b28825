"""Test that concurrent discovery and worker runs lose no data and avoid scanning history."""

import re
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from radiocov import catalog
from radiocov.operators.ledger import unseen
from radiocov.operators.retries import RetryPolicy, get_unfinished_tasks
from radiocov.plans import discovery, ingest
from radiocov.plans.compaction import compact
from radiocov.plans.ingest import IngestionJob
from radiocov.plans.progress import mark_begun, mark_finished, read_ledger
from radiocov.plans.workers import BatchResult, Worker, hourly_cycle
from radiocov.sources.filesystem import Folder
from radiocov.streaming.files import follow_work_lists
from tests.builders import (
    NOW,
    START,
    archives,
    frame,
    gzip_text,
    make_report_name,
    make_simple_report,
    single,
    zip_members,
)
from tests.compare import rows
from tests.test_discovery import remote_bundle, listing, registry
from tests.test_plans import explain_plan, count_plan_nodes


def _make_ingestion(warehouse, **options) -> IngestionJob:
    return IngestionJob(
        warehouse, NOW, counter_tables=[catalog.SERVING_COUNTERS], **options
    )


def _remote_report(timestamp: str, station: int = 1) -> tuple:
    return (
        "12",
        f"/nsn/{timestamp[:8]}/7",
        f"{make_report_name(station=station, stamp=timestamp)}.gz",
    )


def _list_paths(folder) -> set[Path]:
    return set(Path(folder).rglob("*"))


class FakeStagingSite:
    """A staging directory that simulates file transfers when a test calls `land`."""

    def __init__(self, warehouse, folder: Path):
        self.warehouse = warehouse
        self.stage = str(folder)
        folder.mkdir()

    def dispatch(self, *files: tuple, as_of: datetime = NOW) -> int:
        inputs = self.warehouse, listing(*files), registry(), as_of
        return discovery.discover(*inputs, staging_root=self.stage).count()

    def resend(self, *files: tuple, hours_later: int) -> int:
        inputs = (
            self.warehouse,
            listing(*files),
            registry(),
            NOW + timedelta(hours=hours_later),
        )
        return discovery.resend(*inputs, staging_root=self.stage).count()

    def land(self, *files: tuple) -> None:
        for server, folder, name in files:
            path = Path(self.stage, re.search(r"\d{8}", folder)[0], server, name)
            path.parent.mkdir(parents=True, exist_ok=True)
            gzip_bytes = gzip_text(make_simple_report())
            zip_bytes = zip_members((f"{make_report_name()}.gz", gzip_bytes))
            path.write_bytes(gzip_bytes if name.endswith(".gz") else zip_bytes)

    def loaded(self) -> list[int]:
        return [
            station
            for (station,) in rows(self.warehouse.read(catalog.DOCUMENTS), "enbid")
        ]


@pytest.fixture
def site(warehouse, tmp_path):
    return FakeStagingSite(warehouse, tmp_path / "stage")


def test_dispatch_keeps_ledger_row_during_concurrent_status_updates(site, meanwhile):
    task_df = frame("filelist", [(12, f"{site.stage}/20240203/12/earlier", NOW, NOW)])
    site.warehouse.append(catalog.LEDGER, task_df)

    def update_task_status() -> None:
        mark_begun(site.warehouse, task_df, NOW, any_new=False)
        mark_finished(site.warehouse, task_df, NOW)

    meanwhile(update_task_status)
    assert [site.dispatch(_remote_report("20240203000000")) for _ in range(2)] == [1, 0]
    assert rows(read_ledger(site.warehouse), "taskbegin", "taskend") == [
        (None, None),
        (NOW, NOW),
    ]


def test_concurrent_discoveries_dispatch_each_file_once(site, meanwhile):
    shared, only_first, only_second = (
        _remote_report("20240203000000", station) for station in (1, 2, 3)
    )
    meanwhile(lambda: site.dispatch(shared, only_second))
    assert site.dispatch(shared, only_first) == 1
    count_exprs = "count(*)", "count(DISTINCT filename)"
    assert rows(discovery.read_work_items(site.warehouse), *count_exprs) == [(3, 3)]
    assert rows(read_ledger(site.warehouse), *count_exprs) == [(3, 3)]


def test_concurrent_status_updates_each_append_one_row(warehouse, meanwhile):
    ledger_df = frame(
        "filelist", [(1, f"/stage/20240130/1/{n}", START, START) for n in range(200)]
    )
    warehouse.append(catalog.LEDGER, ledger_df)
    ledger_paths = _list_paths(f"{warehouse.root}/filelist")
    first_df, second_df = (
        ledger_df.filter(f"endswith(filename, '/{number}')") for number in (7, 8)
    )

    meanwhile(lambda: mark_finished(warehouse, second_df, NOW))
    mark_finished(warehouse, first_df, NOW)

    assert _list_paths(f"{warehouse.root}/filelist") == ledger_paths
    assert warehouse.read(catalog.TASK_STAMPS).count() == 2
    assert rows(read_ledger(warehouse), "count(*)", "count(taskend)") == [(200, 2)]


def test_discovery_prunes_ledger_partitions_and_avoids_ledger_shuffle(
    site, monkeypatch, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    days = ("20231101", "20240201", "20240202", "20240203")
    for prefix in ("a", "b"):
        # The timestamps are deliberately wrong: only the path determines a task's partition.
        paths = (
            f"{site.stage}/{day}/12/{prefix}{number}"
            for day in days
            for number in range(30)
        )
        existing_df = frame("filelist", [(12, path, START, START) for path in paths])
        site.warehouse.append(catalog.LEDGER, existing_df)
    files = [
        _remote_report(timestamp) for timestamp in ("20240202230000", "20240203000000")
    ]
    assert site.dispatch(files[0]) == 1
    assert compact(site.warehouse, catalog.LEDGER, ["2024-02-02"]) == ["2024-02-02"]

    joins = []
    listed_dirs = set()
    original_names = Folder.names
    monkeypatch.setattr(
        discovery, "unseen", lambda *args: joins.append(unseen(*args)) or joins[0]
    )
    monkeypatch.setattr(
        Folder,
        "names",
        lambda self, name="": listed_dirs.add(name) or original_names(self, name),
    )
    assert site.dispatch(*files) == 1
    assert listed_dirs - {""} == {"filelist/day=2024-02-02", "filelist/day=2024-02-03"}
    assert count_plan_nodes(
        joins[0], "Exchange"
    ) == 1 and "Bucketed: true" in explain_plan(joins[0])


def test_worker_waits_for_missing_files_without_duplicate_status_updates(site):
    worker = Worker(_make_ingestion(site.warehouse))
    on_time, delayed, dispatched_later = (
        _remote_report("20240203000000", station) for station in (1, 2, 3)
    )
    site.dispatch(on_time, delayed)
    site.land(on_time, dispatched_later)
    assert (worker.work(site.stage), site.loaded()) == (BatchResult(1, 1), [1])
    site.dispatch(dispatched_later, as_of=NOW - timedelta(hours=1))
    assert (worker.work(site.stage), site.loaded()) == (BatchResult(1, 1), [1, 3])
    assert Worker(worker.ingestion, "singles").work(site.stage) == BatchResult(0, 1)
    assert site.warehouse.read(catalog.TASK_STAMPS).count() == 5
    site.land(delayed)
    assert (worker.work(site.stage), site.loaded()) == (BatchResult(1, 0), [1, 2, 3])
    assert rows(read_ledger(site.warehouse), "count(*)", "count(taskend)") == [(3, 3)]


def test_idle_trigger_skips_directory_listing_and_writes_no_data(
    site, scratch_folder, monkeypatch
):
    def run_trigger() -> None:
        worker = Worker(_make_ingestion(site.warehouse))
        writer = follow_work_lists(worker, lambda: site.stage, lambda: NOW)
        writer.trigger(availableNow=True).start().awaitTermination()

    def list_data_paths() -> set[Path]:
        return {
            path
            for path in _list_paths(site.warehouse.root)
            if "streams" not in path.parts
        }

    staged, missing = (_remote_report("20240203000000", station) for station in (1, 2))
    site.dispatch(staged, missing)
    site.land(staged)
    run_trigger()
    assert site.loaded() == [1] and not _list_paths(scratch_folder)

    paths_before = list_data_paths()
    monkeypatch.setattr(Folder, "names", lambda *args: 1 / 0)
    monkeypatch.setattr(ingest, "list_members", lambda *args: 1 / 0)
    run_trigger()
    assert list_data_paths() == paths_before and not _list_paths(scratch_folder)


def test_worker_recovers_from_failure_before_saving_progress(site, monkeypatch):
    worker = Worker(_make_ingestion(site.warehouse))
    file = _remote_report("20240203000000")
    assert worker.work(site.stage) == BatchResult(0, 0)
    site.dispatch(file)
    site.land(file)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ingest, "mark_finished", lambda *args: 1 / 0)
        worker.work(site.stage)
    assert [worker.work(site.stage) for _ in range(2)] == [
        BatchResult(1, 0),
        BatchResult(0, 0),
    ]
    assert site.loaded() == [1]


def test_worker_stops_waiting_for_missing_file_after_retention_period(site):
    site.dispatch(_remote_report("20240203000000"))
    assert Worker(_make_ingestion(site.warehouse)).work(site.stage) == BatchResult(0, 1)
    later = datetime(2024, 6, 1)
    site.dispatch(_remote_report("20240601000000"), as_of=later)
    assert Worker(replace(_make_ingestion(site.warehouse), as_of=later)).work(
        site.stage
    ) == BatchResult(0, 1)
    assert rows(read_ledger(site.warehouse), "count(taskbegin)", "count(taskend)") == [
        (2, 0)
    ]


def test_hourly_cycle_loads_single_reports_and_bundles_idempotently(site):
    files = _remote_report("20240203000000"), remote_bundle("20240202230000")
    site.land(*files)

    def run_cycle() -> tuple[int, int]:
        inputs = (
            _make_ingestion(site.warehouse, keep_samples=True),
            listing(*files),
            registry(),
        )
        dispatched_df, batch_result = hourly_cycle(
            *inputs, site.stage, staging_root=site.stage
        )
        return dispatched_df.count(), batch_result.finished

    assert [sum(counts) for counts in zip(run_cycle(), run_cycle())] == [2, 2]
    paths_before = _list_paths(site.warehouse.root)
    assert run_cycle() == (0, 0) and _list_paths(site.warehouse.root) == paths_before
    count_exprs = "count(*)", "count(DISTINCT sample_id)", "count(DISTINCT doc_id)"
    assert rows(site.warehouse.read(catalog.SAMPLES), *count_exprs) == [(4, 4, 2)]


def test_concurrent_ingestions_never_load_duplicate_documents(warehouse, meanwhile):
    ingestion = _make_ingestion(warehouse)
    first, second, third = (
        archives(single(make_simple_report(), station=n)) for n in (1, 2, 3)
    )
    meanwhile(lambda: ingestion.load(second))
    ingestion.load(first)
    meanwhile(lambda: ingestion.load(third))
    with pytest.raises(RuntimeError, match="same documents"):
        ingestion.load(third)
    assert rows(warehouse.read(catalog.SERVING_COUNTERS), "enbid") == [(1,), (2,), (3,)]


def test_retries_back_off_exponentially_until_max_sends(spark):
    def make_ledger_row(name: str, *hours_ago: int | None) -> tuple:
        return (
            1,
            name,
            START,
            *(hours and NOW - timedelta(hours=hours) for hours in hours_ago),
        )

    dispatch_ages = {"fresh": [1], "just due": [2], "repeated": [3, 3], "twice": [9, 3]}
    dispatch_ages["lost"] = [30, 20, 9]
    ledger_rows = [
        make_ledger_row(name, hours)
        for name, ages in dispatch_ages.items()
        for hours in ages
    ]
    ledger_rows += [
        make_ledger_row("running", 9, 1),
        make_ledger_row("ended", 9),
        make_ledger_row("ended", 8, None, 7),
    ]
    tasks_df = get_unfinished_tasks(
        frame("filelist", ledger_rows), NOW, RetryPolicy(hours=2, max_sends=3)
    )
    assert rows(tasks_df, "filename", "sends", "verdict") == [
        ("fresh", 1, "waiting"),
        ("just due", 1, "due"),
        ("lost", 3, "given_up"),
        ("repeated", 1, "due"),
        ("running", 1, "waiting"),
        ("twice", 2, "waiting"),
    ]
    assert get_unfinished_tasks(frame("filelist", []), NOW).isEmpty()


def test_lost_transfer_is_resent_and_loaded_exactly_once(site, meanwhile):
    worker = Worker(_make_ingestion(site.warehouse))
    copied, lost, removed, undispatched = (
        _remote_report("20240203000000", n) for n in (1, 2, 3, 4)
    )
    site.dispatch(copied, lost, removed)
    site.land(copied)
    assert worker.work(site.stage) == BatchResult(1, 2)

    resend_counts = []
    meanwhile(
        lambda: resend_counts.append(
            site.resend(copied, lost, undispatched, hours_later=2)
        )
    )
    resend_counts.append(site.resend(copied, lost, undispatched, hours_later=2))
    assert resend_counts == [1, 0]

    site.land(lost)
    assert (worker.work(site.stage), site.loaded()) == (BatchResult(1, 1), [1, 2])
    assert rows(read_ledger(site.warehouse), "count(*)", "count(taskend)") == [(4, 3)]
