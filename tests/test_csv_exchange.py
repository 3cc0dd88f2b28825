"""Tests for writing, merging and loading the CSV dialect. The malformed lines are synthetic."""

from datetime import datetime

from radiocov import catalog
from radiocov.plans import csv_exchange
from radiocov.plans.ingest import COUNTER_TABLES, IngestionJob
from radiocov.schemas import CSV_LAYOUTS
from radiocov.session import clone_session
from radiocov.sources.counter_csv import csv_line_sql, matches_layout, parse_lines
from radiocov.sources.folders import read_csv_folder, read_xml_folder
from radiocov.sources.warehouse import Warehouse
from tests.builders import (
    NOW,
    STATION,
    archives,
    make_counter,
    counters,
    frame,
    make_report_name,
    make_simple_report,
    single,
)
from tests.compare import assert_same_rows, rows

CSV_LINE = "2024-01-30 10:00:00.000,1,257,1650,2,-209.0,1,NIL,None"


def test_counter_line_serializes_exactly_and_round_trips(spark):
    # This timestamp falls in the daylight saving gap of the test time zone.
    start = datetime(2024, 3, 10, 2, 30, 0, 120000)
    counters_df = counters(
        make_counter(3, starttime=start, rsrp_avg_cmcc=-(10**12), arfcn_str='a,"b"')
    )
    lines_df = counters_df.selectExpr(f"{csv_line_sql('cmpcounter')} AS line")
    expected_line = f'"2024-03-10 02:30:00.120",1001,256257,-1000000000000.0,3,{"NIL," * 12}"a,""b""",NIL'
    assert rows(lines_df, "line", matches_layout("line", "cmpcounter")) == [
        (expected_line, True)
    ]
    assert_same_rows(parse_lines(lines_df, "cmpcounter"), counters_df.drop("loaded_at"))


def test_merge_preserves_line_boundaries(spark, tmp_path):
    files = [
        ("/spool/包 1=%/a.t.csv", "x\r\n\r\nlast"),
        ("/spool/包 1=%/b.t.csv", "x\n\n y\rz \n"),
        ("/spool/包 1=%/b.t", "unfinished"),
        ("/spool/包 1=%/b.t.CSV", "unfinished"),
        ("/spool/b.zip/plain.csv", "no table"),
        ("/spool/b.zip/a.u.csv", "x"),
    ]
    csv_exchange.merge_files(frame("counter_files", files), tmp_path / "merged")
    merged_df = csv_exchange.read_merged(spark, str(tmp_path / "merged"))
    assert rows(merged_df, "merged_name", "line") == [
        ("/spool/b.zip.u.csv", "x"),
        *(("/spool/包 1=%.t.csv", line) for line in (" y\rz ", "last", "x", "x")),
    ]


def test_merge_of_only_incomplete_files_is_empty(spark, tmp_path):
    csv_exchange.merge_files(
        frame("counter_files", [("/spool/a/b.t", "x")]), tmp_path / "merged"
    )
    assert rows(csv_exchange.read_merged(spark, str(tmp_path / "merged"))) == []


def test_merge_keeps_duplicate_files_and_skips_null_and_empty_files(spark, tmp_path):
    files = [
        *[("/spool/a/one.t.csv", "x\ny")] * 2,
        ("/spool/a/null.t.csv", None),
        ("/spool/b/empty.t.csv", "\r\n"),
        (None, "x"),
    ]
    csv_exchange.merge_files(frame("counter_files", files), tmp_path / "merged")
    merged_df = csv_exchange.read_merged(spark, str(tmp_path / "merged"))
    assert merged_df.columns == ["line", "merged_name"]
    assert rows(merged_df, "merged_name", "line") == [
        ("/spool/a.t.csv", line) for line in "xxyy"
    ]


def test_merge_keeps_outputs_separate_on_hash_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_exchange, "_OUTPUT_HASH", "length(output)")
    files = [("/spool/a/one.t.csv", "x"), ("/spool/b/one.t.csv", "y")]
    csv_exchange.merge_files(frame("counter_files", files), tmp_path / "merged")
    merged_df = csv_exchange.read_merged(spark, str(tmp_path / "merged"))
    assert rows(merged_df, "merged_name", "line") == [
        ("/spool/a.t.csv", "x"),
        ("/spool/b.t.csv", "y"),
    ]


def test_read_merged_coalesces_small_outputs_and_splits_large_ones(spark, tmp_path):
    small_files = [(f"/spool/{bundle}/one.t.csv", "x") for bundle in range(60)]
    large_file = ("/spool/large/one.t.csv", f"{'y' * 999}\n" * 4000)
    csv_exchange.merge_files(
        frame("counter_files", [*small_files, large_file]), tmp_path / "merged"
    )
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "1m"})
    open_cost = session.conf.get("spark.sql.files.openCostInBytes")

    merged_df = csv_exchange.read_merged(session, str(tmp_path / "merged"))
    assert merged_df.sparkSession is session
    assert session.conf.get("spark.sql.files.openCostInBytes") == open_cost
    merged_rows = merged_df.selectExpr("line", "spark_partition_id() AS task").collect()
    partition_ids = {
        prefix: [row.task for row in merged_rows if row.line[0] == prefix]
        for prefix in "xy"
    }
    assert (len(partition_ids["x"]), len(partition_ids["y"])) == (60, 4000)
    assert len(set(partition_ids["x"])) <= 15
    assert len(set(partition_ids["y"])) >= 4


def test_file_load_is_atomic_and_idempotent(warehouse):
    valid_contents = [
        f"{CSV_LINE}\r\n\n{CSV_LINE}",
        ",".join(f'"{field}"' for field in CSV_LINE.split(",")),
        CSV_LINE.replace("2024-01-30 10:00:00.000", "NIL"),
        "",
    ]
    invalid_contents = [
        f"{CSV_LINE}\n{CSV_LINE},1",
        f"{CSV_LINE}\n{CSV_LINE[:-5]}",
        CSV_LINE.replace("-209.0", "-209.5"),
        CSV_LINE.replace("NIL", "None"),
        CSV_LINE.replace("NIL", ""),
        CSV_LINE.replace("01-30", "02-30"),
        CSV_LINE.replace("1650", "3000000000"),
    ]
    files = [
        (f"/{n:02}.freqcounter.csv", text)
        for n, text in enumerate(valid_contents + invalid_contents)
    ]
    files_df = frame("counter_files", [*files, ("/x.FREQCOUNTER.csv", CSV_LINE)])
    for _ in range(2):
        csv_exchange.load_files(warehouse, files_df, NOW)

    statuses = [
        row[1] for row in rows(warehouse.read(catalog.CSV_FILES), "file_path", "status")
    ]
    assert statuses == ["loaded"] * len(valid_contents) + ["rejected"] * len(
        invalid_contents
    ) + ["skipped"]
    stored_df = warehouse.read(catalog.CARRIER_COUNTERS)
    assert rows(stored_df, "freq_rsrp_accumulate", "nc_operator") == [(-209, None)] * 4
    quarantined_df = warehouse.read(catalog.CSV_QUARANTINE)
    assert rows(quarantined_df, "file_path", "csv_text") == files[len(valid_contents) :]


def test_merge_handles_very_long_folder_paths(spark, tmp_path):
    folders = [f"/spool/{'甲' * 80}/{'long/' * 50}{suffix}" for suffix in ("a", "b")]
    files_df = frame(
        "counter_files", [(f"{folder}/one.t.csv", "x") for folder in folders]
    )
    csv_exchange.merge_files(files_df, tmp_path / "merged")
    merged_df = csv_exchange.read_merged(spark, str(tmp_path / "merged"))
    assert rows(merged_df, "merged_name", "line") == [
        (f"{folder}.t.csv", "x") for folder in folders
    ]
    assert len(list(tmp_path.glob("merged/source=*"))) == 1


def test_numeric_range_check_uses_value_not_digit_count(spark):
    cases = [
        (CSV_LINE.replace("1650", "2000000000"), True),
        (CSV_LINE.replace("1650", '"0000038400.0"'), True),
        (CSV_LINE.replace("1650", "2147483648"), False),
        (CSV_LINE.replace("257", str(2**63 - 1)), True),
        (CSV_LINE.replace("257", str(2**63)), False),
        ("2000000000", False),
    ]
    lines_df = frame("line string, expected boolean", cases)
    assert rows(lines_df, "line", matches_layout("line", "freqcounter")) == sorted(
        cases
    )


def test_empty_file_is_accepted_and_repaired_file_loads_exactly_once(
    spark, warehouse, tmp_path
):
    spool_dir = tmp_path / "spool"
    spool_dir.mkdir()
    (spool_dir / "empty.freqcounter.csv").touch()
    for text, status in (
        (CSV_LINE[:-5], "rejected"),
        (CSV_LINE, "loaded"),
        (CSV_LINE, "loaded"),
    ):
        (spool_dir / "mended.freqcounter.csv").write_text(text)
        csv_exchange.load_files(warehouse, read_csv_folder(spark, spool_dir), NOW)
        assert rows(warehouse.read(catalog.CSV_FILES), "status") == [
            ("loaded",),
            (status,),
        ]
        assert warehouse.read(catalog.CSV_QUARANTINE).count() == (status == "rejected")
    assert warehouse.read(catalog.CARRIER_COUNTERS).count() == 1


def test_convert_then_load_matches_direct_ingestion(spark, warehouse, tmp_path):
    xml_dir = tmp_path / "xml"
    xml_dir.mkdir()
    (xml_dir / make_report_name()).write_text(make_simple_report())
    (xml_dir / make_report_name(station=2)).write_text("<cut")
    csv_exchange.convert_reports(read_xml_folder(spark, xml_dir), tmp_path / "csv", NOW)
    csv_exchange.load_files(warehouse, read_csv_folder(spark, tmp_path / "csv"), NOW)

    direct_warehouse = Warehouse(spark, tmp_path / "direct")
    IngestionJob(direct_warehouse, NOW, frame("enb_sp", [(STATION,)])).load(
        archives(single(make_simple_report()))
    )
    for table in (*COUNTER_TABLES, catalog.SERVING_DETAIL):
        columns = CSV_LAYOUTS[table.name]
        assert (
            rows(warehouse.read(table), *columns)
            == rows(direct_warehouse.read(table), *columns)
            != []
        )
    assert warehouse.read(catalog.NEIGHBOUR_DETAIL).count() == 3
    rejects_df = spark.read.csv(str(tmp_path / "csv/rejects"), header=True)
    assert rows(rejects_df, "status") == [("bad_xml",)]
