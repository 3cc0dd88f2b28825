"""Check the file-processing queries against a row-by-row Python reference implementation."""

import hashlib
import json
import re
from collections import Counter
from datetime import datetime, timedelta
from statistics import mean

import pyarrow as pa
import pytest

from radiocov.queries import (
    counters_sql,
    csv_exchange,
    csv_exchange_sql,
    discovery,
    discovery_sql,
    ingestion,
    maps_sql,
    parsing,
    reports_sql,
)
from radiocov.schemas import SERVING_COLUMNS
from tests import brute_force
from tests.builders import NOW, make_arrow_table
from tests.compare import assert_matches_sql, assert_same_rows, database

# Maps each ingested table to its reference SQL and the column used as its control total.
TABLES = {
    "sccounter": (counters_sql.SERVING_COUNTERS, "sc_rsrp_numerator"),
    "nccounter": (counters_sql.NEIGHBOUR_COUNTERS, "nc_rsrpdiff_numerator"),
    "cmpcounter": (counters_sql.OPERATOR_COUNTERS, "rsrp_maxavg_cmcc"),
    "nccmpcounter": (counters_sql.NEIGHBOUR_OPERATOR_COUNTERS, "nc_rsrp_accumulate"),
    "freqcounter": (counters_sql.CARRIER_COUNTERS, "freq_rsrp_accumulate"),
    "scinfo": (counters_sql.SERVING_DETAIL.replace("sample_id", "doc_id"), "ltescrsrp"),
}


def archive_database(data_dir: str):
    """Return a DuckDB connection whose ``ue_samples`` come from the accepted ``documents``."""
    unpacked = brute_force.unpack(brute_force.read_records(data_dir, "landed_archives"))
    reports = {
        i: r for i, doc in enumerate(unpacked) if (r := doc.report()).is_current(NOW)
    }
    documents = [
        {**document.archive, "doc_id": doc_id, "member_no": document.member_no}
        for doc_id, document in enumerate(unpacked)
    ]
    return database(
        data_dir,
        ue_samples=make_arrow_table(
            "ue_samples", brute_force.build_sample_rows(reports)
        ),
        documents=pa.Table.from_pylist(documents),
    )


@pytest.fixture(scope="module")
def documents(data_dir):
    return brute_force.unpack(brute_force.read_records(data_dir, "landed_archives"))


@pytest.fixture(scope="module")
def reports(data_dir):
    return brute_force.read_reports(data_dir)


@pytest.fixture(scope="module")
def ingested(spark, data_dir):
    return archive_database(data_dir)


def test_registry_and_manifest(spark, data_dir):
    lines = brute_force.read_records(data_dir, "source_registry")
    listing = brute_force.read_records(data_dir, "remote_listing")
    assert_same_rows(
        discovery.source_registry_load(spark, data_dir), brute_force.registry(lines)
    )
    assert_same_rows(
        discovery.file_manifest(spark, data_dir),
        brute_force.build_manifest(listing, lines),
    )


def test_valid_recent_and_unseen_files(spark, data_dir):
    valid_files = brute_force.valid_files(data_dir)
    recent_files = [
        file
        for file in valid_files
        if timedelta(0) <= NOW - file[2] < timedelta(days=7)
    ]
    assert_same_rows(discovery.valid_files(spark, data_dir), valid_files)
    assert_same_rows(discovery.file_time_window(spark, data_dir), recent_files)
    assert_same_rows(
        discovery.unseen_files(spark, data_dir), brute_force.unseen_files(data_dir)
    )


def test_hourly_discovery(spark, data_dir):
    unseen_files = brute_force.unseen_files(data_dir)
    expected = [
        (*file[:4], NOW)
        for file in unseen_files
        if datetime(2024, 2, 2, 22) <= file[2] <= NOW
    ]
    assert_same_rows(discovery.hourly_discovery(spark, data_dir), expected)


def test_catch_up_discovery(spark, data_dir):
    expected = [
        (*file[:4], (NOW - file[2]) // timedelta(hours=1))
        for file in brute_force.unseen_files(data_dir)
        if datetime(2024, 1, 22) <= file[2] < datetime(2024, 2, 3)
    ]
    assert_same_rows(discovery.catch_up_discovery(spark, data_dir), expected)


def test_ledger_record(spark, data_dir):
    existing_rows = [
        tuple(row.values()) for row in brute_force.read_records(data_dir, "filelist")
    ]
    new_rows = [
        (nid, path, hour, NOW, None, None, None)
        for path, nid, hour, *_ in brute_force.unseen_files(data_dir)
        if timedelta(0) <= NOW - hour < timedelta(days=7)
    ]
    assert_same_rows(discovery.ledger_record(spark, data_dir), existing_rows + new_rows)


def test_resend_stalled_files(spark, data_dir):
    tasks = database(data_dir).sql(discovery_sql.STALLED_TASKS).fetchall()
    due_keys = {task[:2] for task in tasks if task[-1] == "due"}
    expected = [
        file
        for file in brute_force.valid_files(data_dir)
        if file[:2] in due_keys and timedelta(0) <= NOW - file[2] < timedelta(days=7)
    ]
    assert expected
    assert_same_rows(discovery.resend_stalled_files(spark, data_dir), expected)


def test_unpack_bundles_and_singles(spark, data_dir, documents):
    def fingerprint(document):
        return (
            document.name,
            len(document.content),
            hashlib.sha256(document.content).hexdigest(),
        )

    readable = [document for document in documents if not document.fault]
    bundle_rows = [
        (d.path, d.member_no, *fingerprint(d))
        for d in readable
        if d.member_no is not None
    ]
    single_rows = [
        (d.path, d.archive["nid"], *fingerprint(d))
        for d in readable
        if d.member_no is None
    ]
    assert_same_rows(parsing.unpack_bundles(spark, data_dir), bundle_rows)
    assert_same_rows(parsing.unpack_singles(spark, data_dir), single_rows)


def test_reject_bad_inputs(spark, data_dir, documents):
    expected = [
        (
            document.path,
            document.member_no,
            "expired" if report.status == "ok" else report.status,
        )
        for document in documents
        if not (report := document.report()).is_current(NOW)
    ]
    assert_same_rows(ingestion.reject_bad_inputs(spark, data_dir), expected)


def test_late_files(spark, data_dir, documents):
    expected = []
    for document in documents:
        report = document.report()
        landed_at = document.archive["landed_at"]
        if report.is_current(NOW):
            delay_hours = (landed_at - report.starttime.replace(minute=0)) // timedelta(
                hours=1
            )
            document_key = (document.path, document.member_no or 0)
            expected.append(
                (*document_key, report.enbid, report.starttime, landed_at, delay_hours)
            )
    assert_same_rows(
        parsing.late_files(spark, data_dir), [row for row in expected if row[-1] >= 4]
    )


def test_read_reports_and_retention(spark, data_dir, reports):
    def count_elements(report):
        objects = [item for _, items in report.sections for item in items]
        primary_count = sum("LteScRSRP" in names for names, _ in report.sections)
        counts = (
            len(report.sections),
            primary_count,
            len(objects),
            sum(len(rows) for _, rows in objects),
        )
        return counts if report.status == "ok" else [None] * 4

    assert_same_rows(
        parsing.read_reports(spark, data_dir),
        [
            (key, r.status, r.enbid, r.starttime, r.endtime, *count_elements(r))
            for key, r in reports.items()
        ],
    )
    assert_same_rows(
        parsing.retention_filter(spark, data_dir),
        [
            (key, r.enbid, r.starttime)
            for key, r in reports.items()
            if r.is_current(NOW)
        ],
    )


def test_decode_sections(spark, data_dir, reports):
    expected = []
    for report_id, report in reports.items():
        for section_no, (names, objects) in enumerate(report.sections):
            for name in set(names):
                index = names.index(name)
                values = [
                    brute_force.call_or_none(int, row[index])
                    for _, rows in objects
                    for row in rows
                ]
                numbers = [value for value in values if value is not None]
                totals = (
                    len(numbers),
                    values.count(None),
                    sum(numbers) if numbers else None,
                )
                expected.append(
                    (report_id, section_no, name, index, "LteScRSRP" in names, *totals)
                )
    assert_same_rows(parsing.decode_sections(spark, data_dir), expected)


def test_assemble_merge_and_deduplicate_samples(spark, data_dir, reports):
    samples = brute_force.build_sample_rows(reports)

    def count_and_serialize(entries):
        without_nulls = [
            {k: v for k, v in entry.items() if v is not None} for entry in entries
        ]
        return len(entries), json.dumps(without_nulls, separators=(",", ":"))

    base_columns = (
        "doc_id",
        "object_no",
        "starttime",
        "enbid",
        "eci",
        "ue_id",
        "ts",
        "ltescrsrp",
    )
    assert_same_rows(
        parsing.assemble_samples(spark, data_dir),
        [
            (*map(sample.get, base_columns), *count_and_serialize(sample["neighbours"]))
            for sample in samples
        ],
    )
    merged_columns = ("doc_id", "object_no", *SERVING_COLUMNS, "updates")
    assert_same_rows(
        parsing.merge_secondary(spark, data_dir),
        [map(sample.get, merged_columns) for sample in samples],
    )
    unique_counts = Counter()
    duplicate_counts = Counter()
    for sample in samples:
        unique_counts[sample["doc_id"], sample["eci"]] += 1
        duplicate_counts[sample["doc_id"], sample["eci"]] += sample["repeats"]
    expected = [
        (*key, unique_counts[key], duplicate_counts[key]) for key in unique_counts
    ]
    assert_same_rows(parsing.dedupe_samples(spark, data_dir), expected)


def test_ingest_bundles(spark, data_dir, ingested):
    table_queries = (
        f"""SELECT file_path, '{name}' AS table_name, eci, count(*) AS row_count,
                   sum({control_column})::BIGINT AS level_sum
            FROM ({sql}) JOIN documents USING (doc_id) WHERE member_no IS NOT NULL GROUP BY ALL"""
        for name, (sql, control_column) in TABLES.items()
    )
    result = ingestion.ingest_bundles(spark, data_dir)
    assert_matches_sql(result, ingested, " UNION ALL ".join(table_queries))


def test_ingest_singles(spark, data_dir, ingested):
    count_subqueries = (
        f"""(SELECT count(*) FROM ({TABLES[name][0]}) AS other
             WHERE other.doc_id = sc.doc_id AND other.eci = sc.eci) AS {name}_rows"""
        for name in ("nccounter", "nccmpcounter", "freqcounter")
    )
    sql = f"""
        SELECT file_path, eci, starttime, enbid, COLUMNS('^sc_'), {", ".join(count_subqueries)},
               if(enbid IN (FROM enb_sp), sc_rsrp_counter, 0) AS scinfo_rows
        FROM ({counters_sql.SERVING_COUNTERS}) AS sc JOIN documents USING (doc_id)
        WHERE member_no IS NULL"""
    assert_matches_sql(ingestion.ingest_singles(spark, data_dir), ingested, sql)


def test_archives_to_county_report(spark, data_dir, ingested):
    sql = f"""WITH cmpcounter AS ({counters_sql.OPERATOR_COUNTERS})
              FROM ({reports_sql.COUNTY_COVERAGE})"""
    assert_matches_sql(
        ingestion.archives_to_county_report(spark, data_dir), ingested, sql
    )


def test_late_file_recompute(spark, data_dir, ingested):
    measures = (
        "rsrp_count_cmcc",
        "rsrp_weak_cmcc",
        "rsrp_count_chun",
        "rsrp_count_chte",
    )
    sql = f"""
        WITH late AS (
            FROM ({counters_sql.OPERATOR_COUNTERS}) JOIN documents USING (doc_id)
            WHERE landed_at >= date_trunc('hour', starttime) + INTERVAL 4 HOURS),
        days AS (
            SELECT starttime::DATE::TIMESTAMP AS starttime, enbid, eci,
                   {", ".join(f"sum({name})::BIGINT AS {name}" for name in measures)},
                   count(doc_id) AS late_rows
            FROM (FROM cmpcounter UNION ALL BY NAME FROM late) GROUP BY 1, 2, 3)
        SELECT *, sum(late_rows) OVER (PARTITION BY starttime) > 0 AS rebuilt FROM days"""
    assert_matches_sql(ingestion.late_file_recompute(spark, data_dir), ingested, sql)


def test_xml_to_csv(spark, data_dir, reports):
    current_reports = {
        report_id: r for report_id, r in reports.items() if r.is_current(NOW)
    }
    samples = make_arrow_table(
        "ue_samples", brute_force.build_sample_rows(current_reports)
    )
    connection = database(
        data_dir, ue_samples=samples, enb_sp=samples.select(["enbid"])
    )
    sql_by_table = {name: sql for name, (sql, _) in TABLES.items()}
    table_queries = (
        csv_exchange_sql.build_line_statistics_sql(name, sql)
        for name, sql in (
            sql_by_table | {"ncinfo": counters_sql.NEIGHBOUR_DETAIL}
        ).items()
    )
    result = csv_exchange.xml_to_csv(spark, data_dir)
    assert_matches_sql(result, connection, " UNION ALL ".join(table_queries))


def test_load_counter_csv(spark, data_dir):
    files = brute_force.read_records(data_dir, "counter_files")
    expected = [
        brute_force.load_csv(file["file_path"], file["csv_text"]) for file in files
    ]
    assert_same_rows(csv_exchange.load_counter_csv(spark, data_dir), expected)


def test_extra_serving_fields(spark, data_dir, reports):
    expected = [
        (key, *field)
        for key, report in reports.items()
        for field in report.extra_fields()
    ]
    assert expected
    assert_same_rows(parsing.extra_serving_fields(spark, data_dir), expected)


def _run_load_task(data_dir: str, documents: list, task_key: tuple) -> tuple:
    """Return a load task's expected outcome and its sample, detail row and reject counts."""
    task_reports = [
        d.report() for d in documents if (d.path, d.archive["nid"]) == task_key
    ]
    if not task_reports:
        return "absent", 0, 0, 0
    detail_enbids = {
        row["enbid"] for row in brute_force.read_records(data_dir, "enb_sp")
    }
    accepted = [report for report in task_reports if report.is_current(NOW)]
    enbids = [sample["enbid"] for report in accepted for sample in report.samples()]
    row_counts = (
        len(enbids),
        sum(map(detail_enbids.__contains__, enbids)),
        len(task_reports) - len(accepted),
    )
    return "loaded" if accepted else "rejected", *row_counts


def test_ingest_dispatched(spark, data_dir, documents):
    ledger = brute_force.read_records(data_dir, "filelist")
    task_counts = Counter((row["filename"], row["nid"]) for row in ledger)
    expected = []
    for task_key in task_counts.keys() - {
        (row["filename"], row["nid"]) for row in ledger if row["taskend"]
    }:
        outcome, *row_counts = _run_load_task(data_dir, documents, task_key)
        finished_count = task_counts[task_key] * (outcome != "absent")
        expected.append(
            (*task_key, outcome, *row_counts, task_counts[task_key], finished_count)
        )
    assert_same_rows(ingestion.ingest_dispatched(spark, data_dir), expected)


def test_concurrent_hourly_cycle(spark, data_dir, documents):
    unseen_files = brute_force.unseen_files(data_dir)
    dispatched = {
        file[:2] for file in unseen_files if datetime(2024, 2, 2, 22) <= file[2] <= NOW
    }
    flags_by_task = {task_key: [(False, False)] for task_key in dispatched}
    for row in brute_force.read_records(data_dir, "filelist"):
        task_key = row["filename"], row["nid"]
        flags_by_task.setdefault(task_key, []).append(
            (bool(row["taskbegin"]), bool(row["taskend"]))
        )
    expected = []
    for task_key, flags in flags_by_task.items():
        count, (started, finished), row_counts = (
            len(flags),
            map(sum, zip(*flags)),
            [0] * 3,
        )
        if not finished:
            outcome, *row_counts = _run_load_task(data_dir, documents, task_key)
            started = count
            finished = count * (outcome != "absent")
        expected.append(
            (*task_key, task_key in dispatched, count, started, finished, *row_counts)
        )
    assert_same_rows(ingestion.concurrent_hourly_cycle(spark, data_dir), expected)


def test_unpack_by_content(spark, data_dir):
    expected = []
    for archive in brute_force.read_records(data_dir, "landed_archives"):
        path, content = archive["file_path"], archive["content"]
        members = (
            brute_force.read_zip_entries(content)
            if content[:2] == b"PK"
            else [(0, path, content)]
        )
        for member_no, *member in members:
            expected += (
                (
                    path,
                    member_no,
                    part_no,
                    name,
                    len(payload),
                    hashlib.sha256(payload).hexdigest(),
                )
                for part_no, (name, payload) in enumerate(
                    brute_force.by_content(*member)
                )
                if payload is not None
            )
    assert_same_rows(parsing.unpack_by_content(spark, data_dir), expected)


def test_recover_rejects(spark, larger_data_dir):
    def count_samples(reports) -> list[int]:
        return [len(report.samples()) for report in reports if report.is_current(NOW)]

    expected = []
    for archive in brute_force.read_records(larger_data_dir, "landed_archives"):
        path, content, unpacked_by_content = (
            archive["file_path"],
            archive["content"],
            [],
        )
        members = {
            member_no: member
            for member_no, *member in brute_force.read_zip_entries(content)
        }
        unpacked_by_name = brute_force.unpack([archive])
        failed_members = [
            members.get(d.member_no, (path, content))
            for d in unpacked_by_name
            if d.fault
        ]
        for member in failed_members:
            unpacked_by_content += (
                (name, text) for name, text in brute_force.by_content(*member) if text
            )
        recovered_counts = count_samples(
            brute_force.read_report(*document) for document in unpacked_by_content
        )
        total = sum(
            count_samples(document.report() for document in unpacked_by_name)
        ) + sum(recovered_counts)
        expected.append(
            (
                path,
                len(failed_members),
                len(recovered_counts),
                total,
                sum(recovered_counts),
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(ingestion.recover_rejects(spark, larger_data_dir), expected)


def test_uplink_interference(spark, larger_data_dir):
    readings_by_key = {}
    for report in brute_force.read_reports(larger_data_dir).values():
        for names, objects in (
            section for section in report.sections if "LteScRIP" in section[0]
        ):
            for cell, row in ((key[0], row) for key, rows in objects for row in rows):
                code = brute_force.call_or_none(int, row[names.index("LteScRIP")])
                if code is not None and re.fullmatch("[0-9]+:[0-9]+:[0-9]+", cell):
                    key = (
                        report.starttime.date(),
                        report.enbid,
                        *map(int, cell.split(":")),
                    )
                    readings_by_key.setdefault(key, []).append(
                        (-code, report.starttime)
                    )
    means = {
        key: -mean(code for code, _ in readings)
        for key, readings in readings_by_key.items()
    }
    expected = []
    for key, readings in readings_by_key.items():
        (peak, peak_time), min_mean = min(readings), min(
            m for k, m in means.items() if k[:4] == key[:4]
        )
        expected.append(
            (*key, len(readings), means[key], -peak, peak_time, means[key] - min_mean)
        )
    assert expected
    assert_same_rows(parsing.uplink_interference(spark, larger_data_dir), expected)


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_archives_to_coverage_grid(
    spark, data_dir, ingested, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    sql = f"""
        FROM ({maps_sql.GRID_COVERAGE}) NATURAL JOIN (
            SELECT city, grid_x, grid_y,
                   sum(list_count([n.ltencrsrp FOR n IN neighbours]))::BIGINT AS neighbour_levels
            FROM ({maps_sql.LOCATED_SAMPLES}) WHERE s IS NOT NULL GROUP BY ALL)"""
    assert_matches_sql(
        ingestion.archives_to_coverage_grid(spark, data_dir), ingested, sql
    )
