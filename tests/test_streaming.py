"""Tests for streaming jobs with late data, restarts and replayed micro-batches."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from radiocov import catalog
from radiocov.plans.ingest import IngestionJob
from radiocov.sources.scratch import Scratch
from radiocov.sources.tables import stream_table
from radiocov.sources.warehouse import Update
from radiocov.streaming import coverage, files, hours, sessions
from tests.builders import (
    NOW,
    START,
    make_arrow_table,
    make_counter,
    counters,
    inventory,
    make_inventory_cell,
    sample,
    make_simple_report,
    single,
)
from tests.compare import rows
from tests.test_discovery import remote_bundle, registry


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Provide a function that writes records to a new input file and runs a streaming job.

    The job resumes from its checkpoint and processes all available data. With ``crash``,
    it first fails just after publishing, so the micro-batch is replayed on restart.
    """
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    original_publish = Update._publish

    def publish_then_fail(update):
        original_publish(update)
        raise RuntimeError("lost the cluster")

    def run(job, table: str, records, crash: bool = False) -> None:
        def process_available():
            writer = job(stream_table(spark, input_dir, table))
            writer.trigger(availableNow=True).start().awaitTermination()

        file_index = len(list(Path(input_dir).iterdir()))
        pq.write_table(
            make_arrow_table(table, records), input_dir / f"{file_index}.parquet"
        )
        if crash:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Update, "_publish", publish_then_fail)
                process_available()
        process_available()

    return run


def test_daily_rollup_counts_duplicate_rows_but_not_replayed_batches(
    warehouse, deliver
):
    def job(stream):
        return coverage.maintain_daily_rollup(stream, warehouse)

    table = catalog.LIVE_DAILY_ROLLUP
    late_start = datetime(2023, 6, 1, 23, 45)
    deliver(
        job,
        "cmpcounter",
        [make_counter(1), make_counter(1), make_counter(4, starttime=NOW)],
    )
    folders_before = warehouse.folders(table, [NOW.date()])
    deliver(
        job,
        "cmpcounter",
        [make_counter(1, 1), make_counter(starttime=late_start)],
        crash=True,
    )

    columns = "day(starttime)", "rsrp_count_cmcc", "rsrp_weak_cmcc", "source_rows"
    expected = [(1, None, None, 1), (3, 4, None, 1), (30, 3, 1, 3)]
    assert rows(warehouse.read(table), *columns) == expected
    assert warehouse.folders(table, [NOW.date()]) == folders_before


def test_alerts_are_raised_and_cleared(warehouse, deliver):
    def job(stream):
        return coverage.maintain_cell_windows(stream, warehouse)

    def read_alerts():
        alerts_df = coverage.weak_cell_alerts(warehouse)
        return rows(alerts_df, "hour(window_start)", "minute(window_start)")

    deliver(
        job,
        "cmpcounter",
        [make_counter(400, 200, starttime=START + timedelta(minutes=14))],
    )
    assert read_alerts() == [(9, 15), (9, 30), (9, 45), (10, 0)]
    deliver(
        job, "cmpcounter", [make_counter(600, starttime=START + timedelta(minutes=30))]
    )
    assert read_alerts() == [(9, 15), (9, 30)]


def test_county_hours_count_each_cell_once_per_county(warehouse, deliver):
    inventory_df = inventory(
        *[make_inventory_cell()] * 2,
        make_inventory_cell(country="Lake"),
        make_inventory_cell(city=None),
    )

    def job(stream):
        return coverage.maintain_county_hours(stream, inventory_df, warehouse)

    deliver(job, "ue_samples", [sample(-100), sample(None), sample(-100, eci=5)])
    deliver(job, "ue_samples", [sample(-120, starttime=START + timedelta(minutes=45))])
    assert rows(coverage.county_hours(warehouse)) == [
        (START, "North", county, 2, 1, -110.0, 0.5) for county in ("Hill", "Lake")
    ]


def test_late_sample_merges_sessions_across_midnight(warehouse, deliver):
    def job(stream):
        return sessions.maintain_sessions(stream, warehouse)

    def ts_at(seconds: float) -> datetime:
        return datetime(2024, 1, 31) + timedelta(seconds=seconds)

    def read_sessions():
        sessions_df = sessions.read_handset_sessions(warehouse)
        return rows(sessions_df, "first_ts", "last_ts", "samples", "lowest_dbm")

    first_batch = [
        sample(None, ts=ts_at(seconds)) for seconds in (-70, -40, 20, 20, 50.001)
    ]
    deliver(job, "ue_samples", [*first_batch, sample(ts=ts_at(-10), ue_id=None)])
    separate_session = (ts_at(50.001), ts_at(50.001), 1, None)
    assert read_sessions() == [
        (ts_at(-70), ts_at(-40), 2, None),
        (ts_at(20), ts_at(20), 2, None),
        separate_session,
    ]
    deliver(
        job, "ue_samples", [sample(-120, ts=ts_at(-10)), sample(-90, ts=ts_at(-55))]
    )
    assert read_sessions() == [(ts_at(-70), ts_at(20), 6, -120), separate_session]


def test_task_state_handles_restarts_and_out_of_order_events(warehouse, deliver):
    def job(stream):
        return files.track_tasks(stream, warehouse)

    def make_event(filename, stage, minute):
        return filename, 1, stage, START + timedelta(minutes=minute)

    def read_states():
        return rows(warehouse.read(catalog.LIVE_TASKS), "filename", "attempts", "state")

    first_batch = [
        make_event("a", "taskend", 5),
        make_event("b", "taskbegin", 1),
        make_event("c", "other", 1),
    ]
    deliver(job, "task_events", first_batch, crash=True)
    assert read_states() == [("a", 0, "done"), ("b", 1, "running")]
    deliver(
        job,
        "task_events",
        [
            *first_batch,
            make_event("a", "taskbegin", 1),
            make_event("a", "taskbegin", 9),
        ],
    )
    assert read_states() == [("a", 2, "retrying"), ("b", 1, "running")]


@pytest.mark.parametrize(
    ("maintain", "table", "source", "record"),
    [
        (
            coverage.maintain_cell_windows,
            catalog.LIVE_CELL_WINDOWS,
            "cmpcounter",
            lambda ts: make_counter(1, starttime=ts),
        ),
        (
            sessions.maintain_sessions,
            catalog.LIVE_SESSIONS,
            "ue_samples",
            lambda ts: sample(ts=ts),
        ),
        (
            files.track_tasks,
            catalog.LIVE_TASKS,
            "task_events",
            lambda ts: (f"a_{ts:%Y%m%d%H%M%S}.gz", 1, "taskbegin", ts),
        ),
    ],
    ids=["alerts", "sessions", "tasks"],
)
def test_small_batch_rewrites_only_affected_hour_partition(
    warehouse, deliver, maintain, table, source, record
):
    earlier_ts, later_ts = (START.replace(hour=hour, minute=50) for hour in (3, 10))
    deliver(
        lambda stream: maintain(stream, warehouse),
        source,
        [record(earlier_ts), record(later_ts)],
    )
    before = warehouse.folders(table, [START.date()])
    deliver(lambda stream: maintain(stream, warehouse), source, [record(earlier_ts)])
    after = warehouse.folders(table, [START.date()])
    assert len(after) == 2 and after[0] != before[0] and after[1] == before[1]
    assert not list(Path(warehouse.root).glob("streams/*/state"))


def _period_counter(
    offset_hours: float, count: int | None, weak_count: int | None = None, **fields
) -> dict:
    # DST skips an hour on this night in the test time zone; wall-clock hours must be unaffected.
    start = datetime(2024, 3, 10, 1) + timedelta(hours=offset_hours)
    return make_counter(count, weak_count, starttime=start, **fields)


def test_closed_hours_are_evicted_from_state_and_late_rows_stored_separately(
    warehouse, deliver
):
    def job(stream):
        return hours.close_hours(stream, warehouse)

    def collect_hours(df) -> list[int]:
        return [hour for (hour,) in rows(df, "hour(hour_start)")]

    assert hours.hourly_coverage(warehouse).isEmpty()
    deliver(
        job,
        "cmpcounter",
        [
            _period_counter(0.75, 8, 2),
            _period_counter(1, None),
            _period_counter(3.75, 1),
        ],
    )
    assert collect_hours(hours.read_open_hours(warehouse)) == [1, 2, 4]
    deliver(
        job, "cmpcounter", [_period_counter(0, 2), _period_counter(4, 1)], crash=True
    )
    assert collect_hours(hours.read_open_hours(warehouse)) == [2, 4, 5]
    published_folders = warehouse.folders(catalog.CLOSED_HOURS)

    late_records = [
        _period_counter(0.5, 5, 5),
        _period_counter(0.5, 5, 5),
        _period_counter(-49, 7),
    ]
    deliver(
        job,
        "cmpcounter",
        [*late_records, _period_counter(1.25, 0), _period_counter(30, 1)],
        crash=True,
    )
    assert collect_hours(hours.read_open_hours(warehouse)) == [7]
    assert collect_hours(warehouse.read(catalog.CLOSED_HOURS)) == [1, 2, 4, 5]
    assert set(published_folders) < set(warehouse.folders(catalog.CLOSED_HOURS))
    assert rows(warehouse.read(catalog.LATE_COUNTERS)) == rows(counters(*late_records))
    columns = (
        "hour(hour_start)",
        "closed",
        "samples",
        "coverage_rate",
        "late_rows",
        "late_samples",
    )
    assert rows(hours.hourly_coverage(warehouse), *columns) == [
        (0, True, 0, None, 1, 7),
        (1, True, 10, 0.8, 2, 10),
        (2, True, 0, None, 0, 0),
        (4, True, 1, 1.0, 0, 0),
        (5, True, 1, 1.0, 0, 0),
        (7, False, 1, 1.0, 0, 0),
    ]
    assert collect_hours(hours.hourly_coverage(warehouse, ["2024-03-08"])) == [0]


def test_row_is_late_in_first_batch_after_hour_closes(spark, warehouse, tmp_path):
    batches = [_period_counter(0, 1), _period_counter(4, 1)], [
        _period_counter(0, 10),
        _period_counter(0, 20, eci=5),
    ]
    for index, batch in enumerate(batches):
        pq.write_table(
            make_arrow_table("cmpcounter", batch), tmp_path / f"{index}.parquet"
        )
        os.utime(tmp_path / f"{index}.parquet", (index, index))
    reader = spark.readStream.schema(counters().schema).option("maxFilesPerTrigger", 1)
    writer = hours.close_hours(reader.parquet(f"{tmp_path}/*.parquet"), warehouse)
    writer.trigger(availableNow=True).start().awaitTermination()
    totals = rows(
        hours.hourly_coverage(warehouse).filter("closed"), "samples", "late_samples"
    )
    assert (
        totals == [(0, 20), (1, 10)]
        and warehouse.read(catalog.CLOSED_HOURS).count() == 1
    )


def test_small_closed_hour_is_staged_in_one_file_without_reaggregation(
    warehouse, deliver, monkeypatch
):
    original_keep = Scratch.keep
    original_write = Update.write
    staged_file_counts = []
    plans = []

    def spy_keep(scratch, df):
        staged_df = original_keep(scratch, df)
        staged_file_counts.append(len(staged_df.inputFiles()))
        return staged_df

    def spy_write(update, table, df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_write(update, table, df, *args)

    monkeypatch.setattr(Scratch, "keep", spy_keep)
    monkeypatch.setattr(Update, "write", spy_write)
    records = [
        *(_period_counter(0, 1, eci=eci) for eci in range(40)),
        _period_counter(4, 1),
    ]
    deliver(lambda stream: hours.close_hours(stream, warehouse), "cmpcounter", records)
    assert warehouse.read(catalog.CLOSED_HOURS).count() == 40
    assert set(staged_file_counts) == {1}
    assert len(plans) == 1 and "Aggregate" not in plans[0]


def test_closed_hours_include_null_cells_null_counts_and_duplicate_rows(
    warehouse, deliver
):
    records = [
        *[_period_counter(0, 3, 1, eci=None)] * 2,
        _period_counter(0, None, eci=5),
        _period_counter(4, 1),
    ]
    deliver(lambda stream: hours.close_hours(stream, warehouse), "cmpcounter", records)
    closed_rows = rows(
        warehouse.read(catalog.CLOSED_HOURS), "coalesce(eci, -1)", *hours.MEASURE_EXPRS
    )
    assert closed_rows == [(-1, 2, 6, 2), (5, 1, 0, 0)]


def test_relisted_file_is_dispatched_only_once(warehouse, deliver):
    def job(stream):
        return files.dispatch_new_files(stream, registry(), warehouse)

    old_timestamp = "20200101000000"
    new_timestamp = "20240130100000"
    deliver(job, "remote_listing", [(*remote_bundle(old_timestamp), "file")] * 2)
    second_listing = [
        (*remote_bundle(old_timestamp, "20200101_copy"), "file"),
        (*remote_bundle(new_timestamp), "file"),
    ]
    deliver(job, "remote_listing", second_listing)
    work_list_df = warehouse.read(catalog.WORK_LISTS["bundle"])
    assert rows(work_list_df, "year(filetime)") == [(2020,), (2024,)]


def test_each_path_is_ingested_once(warehouse, deliver):
    def job(stream):
        ingestion_job = IngestionJob(
            warehouse, NOW, counter_tables=[catalog.OPERATOR_COUNTERS]
        )
        return files.ingest_archives(stream, ingestion_job)

    first_archive, second_archive = (
        single(make_simple_report(), station=enbid) for enbid in (1, 2)
    )
    deliver(job, "landed_archives", [first_archive], crash=True)
    deliver(job, "landed_archives", [first_archive, second_archive])
    assert rows(warehouse.read(catalog.OPERATOR_COUNTERS), "enbid") == [(1,), (2,)]
