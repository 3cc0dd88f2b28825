"""Tests that reruns, interruptions and late-arriving files never drop or duplicate rows."""

from datetime import datetime

import pytest

from radiocov import catalog
from radiocov.operators.counters import serving_counters
from radiocov.plans import ingest
from radiocov.plans.ingest import COUNTER_TABLES, IngestionJob
from radiocov.plans.progress import read_ledger
from radiocov.plans.redeliveries import upsert_deliveries, read_deduplicated
from radiocov.sources import xml_scanner
from radiocov.sources.folders import read_archive_folder
from tests.builders import (
    CELL,
    NOW,
    START,
    STATION,
    archive,
    archives,
    bundle,
    frame,
    gzip_text,
    report,
    make_report_name,
    sample,
    samples,
    section,
    make_simple_report,
    single,
    make_xml_object,
    zip_members,
)
from tests.compare import rows

REPORT_MEMBER = (f"{make_report_name('ZTE')}.gz", gzip_text(make_simple_report()))
# Synthetic corruption: the content is not a valid zip file.
CORRUPT_ARCHIVE = archive("undated_bundle.zip", b"broken")


def test_ingestion_is_idempotent_and_independent_of_archive_format(warehouse):
    archives_df = archives(
        bundle(
            REPORT_MEMBER,
            (f"{make_report_name()}.zip", zip_members(("x", make_simple_report()))),
            ("a.txt", ""),
        ),
        single(make_simple_report()),
        single(make_simple_report(), station=5),
        CORRUPT_ARCHIVE,
    )
    job = IngestionJob(warehouse, NOW, frame("enb_sp", [(STATION,)]))
    tables = [
        *COUNTER_TABLES,
        catalog.SERVING_DETAIL,
        catalog.DOCUMENTS,
        catalog.LEDGER,
    ]
    for _ in range(2):
        job.run(archives_df)
        assert [warehouse.read(table).count() for table in tables] == [
            4,
            12,
            4,
            8,
            8,
            6,
            4,
            4,
        ]
        assert rows(warehouse.read(catalog.REJECTS), "member_no", "reason") == [
            (None, "bad_archive"),
            (2, "skipped_member"),
        ]
    assert (
        rows(warehouse.read(catalog.SERVING_COUNTERS), "sc_rsrp_numerator")
        == [(-210,)] * 4
    )
    assert rows(read_ledger(warehouse), "taskend > taskbegin") == [(True,)] * 4


def test_resume_after_failure_between_write_and_ledger_update(warehouse, monkeypatch):
    finished, started, dispatched, new = (
        single(make_simple_report(), station=station_id) for station_id in range(4)
    )
    ledger_rows = [
        (11, finished["file_path"], START, START, None, None),
        (11, finished["file_path"], START, START, START, START),
        (11, started["file_path"], START, START, START, None),
        (11, dispatched["file_path"], START, START, None, None),
        (99, new["file_path"], START, START, START, START),
    ]
    warehouse.append(catalog.LEDGER, frame("filelist", ledger_rows))
    job = IngestionJob(warehouse, NOW, counter_tables=[catalog.SERVING_COUNTERS])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ingest, "mark_finished", lambda *args: 1 / 0)
        job.resume(archives(finished, started))
    assert rows(warehouse.read(catalog.SERVING_COUNTERS), "enbid") == [(1,)]

    archives_df = archives(finished, started, dispatched, new, CORRUPT_ARCHIVE)
    prior_states = rows(job.resume(archives_df), "prior_state")

    assert prior_states == [("begun",), ("new",), ("new",), ("sent",)]
    assert job.resume(archives_df).isEmpty()
    assert rows(warehouse.read(catalog.SERVING_COUNTERS), "enbid") == [(1,), (2,), (3,)]


def test_empty_file_is_rejected_and_repaired_file_loads_once(
    spark, warehouse, tmp_path, monkeypatch
):
    path = tmp_path / "stage/20240130/11/TD-LTE_MRO_ZTE_OMC1_20240130100000_1.zip"
    path.parent.mkdir(parents=True)
    job = IngestionJob(warehouse, NOW, counter_tables=[catalog.SERVING_COUNTERS])

    def run_ingestion() -> tuple:
        job.run(read_archive_folder(spark, tmp_path / "stage"))
        assert rows(read_ledger(warehouse), "nid", "taskend IS NOT NULL") == [
            (11, True)
        ]
        loaded_members = rows(warehouse.read(catalog.SERVING_COUNTERS), "member_no")
        return loaded_members, rows(warehouse.read(catalog.REJECTS), "reason")

    path.touch()
    assert run_ingestion() == ([], [("bad_archive",)])
    path.write_bytes(
        zip_members(REPORT_MEMBER, (REPORT_MEMBER[0], REPORT_MEMBER[1][:-9]))
    )
    assert run_ingestion() == ([(0,)], [("bad_member",)])
    with monkeypatch.context() as patch:
        patch.setattr(
            ingest, "list_members", lambda *args: pytest.fail("opened an archive")
        )
        assert run_ingestion() == ([(0,)], [("bad_member",)])
    path.write_bytes(zip_members(REPORT_MEMBER, REPORT_MEMBER))
    assert run_ingestion() == ([(0,), (1,)], [])


def test_dispatched_tasks_are_marked_started_first_and_missing_files_stay_pending(
    warehouse, tmp_path, monkeypatch
):
    staging_dir = tmp_path / "stage/20240130/11"
    staging_dir.mkdir(parents=True)
    landed_path, missing_path, undispatched_path = (
        staging_dir / f"{make_report_name(station=station_id)}.gz"
        for station_id in (1, 2, 3)
    )
    for path in (landed_path, undispatched_path):
        path.write_bytes(gzip_text(make_simple_report()))
    work_items_df = frame(
        "filelist",
        [
            (11, str(path), START, START)
            for path in (landed_path, landed_path, missing_path)
        ],
    )
    warehouse.append(catalog.LEDGER, work_items_df)
    job = IngestionJob(warehouse, NOW, counter_tables=[catalog.SERVING_COUNTERS])

    def count_started_and_finished() -> list:
        return rows(read_ledger(warehouse), "count(taskbegin)", "count(taskend)")

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ingest, "list_members", lambda *args: 1 / 0)
        job.run_dispatched(work_items_df, tmp_path / "stage")
    assert count_started_and_finished() == [(3, 0)]
    tasks_df = job.run_dispatched(work_items_df, tmp_path / "stage")
    assert rows(tasks_df.drop("filetime")) == [
        (str(landed_path), 11, True),
        (str(missing_path), 11, False),
    ]
    assert count_started_and_finished() == [(3, 2)]
    assert rows(warehouse.read(catalog.SERVING_COUNTERS), "enbid") == [(1,)]


def test_sample_and_document_ids_are_unique_across_runs(warehouse):
    job = IngestionJob(warehouse, NOW, counter_tables=[], keep_samples=True)
    bundles = [bundle(*[REPORT_MEMBER] * 10, part=part) for part in (1, 2)]
    for batch in (bundles[:1], bundles, bundles):
        job.load(archives(*batch))
    count_exprs = "count(*)", "count(DISTINCT sample_id)", "count(DISTINCT doc_id)"
    assert rows(warehouse.read(catalog.SAMPLES), *count_exprs) == [(40, 40, 20)]


def test_large_and_small_reports_in_one_bundle_are_counted_consistently(
    warehouse, monkeypatch
):
    monkeypatch.setattr(xml_scanner, "WHOLE_BYTES", 5000)
    xml_text = report(
        section("LteScRSRP", *(make_xml_object("41", ue=i % 300) for i in range(900)))
    )
    large_member, truncated_member = (
        (REPORT_MEMBER[0], gzip_text(variant)) for variant in (xml_text, xml_text[:-9])
    )
    tables = [catalog.SERVING_COUNTERS]
    job = IngestionJob(warehouse, NOW, counter_tables=tables, keep_samples=True)
    job.load(
        archives(bundle(large_member, REPORT_MEMBER, large_member, truncated_member))
    )
    counter_rows = rows(
        warehouse.read(*tables), "member_no", "sc_rsrp_counter", "sc_rsrp_numerator"
    )
    assert counter_rows == [(0, 300, -30_000), (1, 2, -210), (2, 300, -30_000)]
    assert rows(warehouse.read(catalog.REJECTS), "member_no", "reason") == [
        (3, "bad_xml")
    ]
    count_exprs = "count(*)", "count(DISTINCT sample_id)", "count(DISTINCT doc_id)"
    assert rows(warehouse.read(catalog.SAMPLES), *count_exprs) == [(602, 602, 3)]


def test_late_reports_rebuild_only_affected_days_and_count_once(warehouse):
    def make_member(start_time: str) -> tuple:
        return REPORT_MEMBER[0], gzip_text(make_simple_report(start=start_time))

    start_times = ["2024-01-29T23:45:00", "2024-01-30T10:45:00", "2024-01-30T11:00:00"]
    archives_df = archives(
        bundle(*map(make_member, start_times), landed_at=datetime(2024, 1, 30, 14))
    )
    job = IngestionJob(warehouse, NOW, counter_tables=[catalog.OPERATOR_COUNTERS])

    assert job.add_late_reports(archives_df) == ["2024-01-29", "2024-01-30"]
    assert job.add_late_reports(archives_df) == []
    daily_df = warehouse.read(catalog.DAILY_ROLLUP)
    assert rows(daily_df, "day(starttime)", "rsrp_count_cmcc") == [(29, 2), (30, 2)]

    job.load(archives_df)
    assert rows(warehouse.read(catalog.OPERATOR_COUNTERS), "member_no") == [
        (0,),
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 1, 0)])
def test_upsert_keeps_most_complete_delivery_regardless_of_order(warehouse, order):
    deliveries = [
        samples(sample(doc_id=1), sample(doc_id=1, eci=CELL + 1)),
        samples(sample(doc_id=2), sample(doc_id=2)),
        samples(sample(doc_id=3)),
    ]
    for index in order:
        upsert_deliveries(warehouse, serving_counters(deliveries[index]))
    deduplicated_df = read_deduplicated(warehouse)
    assert rows(deduplicated_df, "eci", "doc_id", "sc_rsrp_counter", "deliveries") == [
        (CELL, 2, 2, 3)
    ]
