"""End-to-end CLI tests, from input files on disk to exported reports."""

import gzip

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import lit

from radiocov import catalog, queries
from radiocov.cli import main
from radiocov.plans.progress import read_ledger
from radiocov.schemas import CSV_LAYOUTS
from tests.builders import (
    START,
    STATION,
    make_arrow_table,
    make_counter,
    counters,
    gzip_text,
    make_inventory_cell,
    make_report_name,
    make_simple_report,
)
from tests.compare import rows


def test_pipeline_from_staging_folder_to_exported_reports(warehouse, tmp_path, capsys):
    def run_job(job: str, *options) -> str:
        main([job, "--warehouse", warehouse.root, *map(str, options)])
        return capsys.readouterr().out

    def stage_report(timestamp: str) -> None:
        (staging_dir / f"{make_report_name(stamp=timestamp)}.gz").write_bytes(
            gzip_text(make_simple_report())
        )

    staging_dir = tmp_path / "stage/20240130/11"
    staging_dir.mkdir(parents=True)
    for name, records in {
        "eutrancell_res": [make_inventory_cell()],
        "enb_sp": [(STATION,)],
    }.items():
        pq.write_table(make_arrow_table(name, records), tmp_path / f"{name}.parquet")
    as_of = "--as-of", "2024-01-31T01:20"

    stage_report("20240130100000")
    run_job("ingest", "--files", tmp_path / "stage", "--tables", tmp_path, *as_of)
    run_job("export", "--tables", tmp_path, "--target", tmp_path / "out", *as_of)
    stage_report("20240130101500")
    run_job(
        "stream-ingest",
        "--files",
        tmp_path / "stage",
        "--once",
        "--keep-samples",
        *as_of,
    )
    assert warehouse.read(catalog.SAMPLES).count() == 2
    assert run_job("compact", "--table", "cmpcounter") == "compacted days: 2024-01-30\n"
    assert (
        run_job("recover", "--files", tmp_path / "stage", *as_of)
        == "looked at 0 rejects\n"
    )
    assert run_job("rollups", *as_of) == "summed days: 2024-01-30\n"
    run_job("daily-reports", "--tables", tmp_path, *as_of)
    run_job("export", "--tables", tmp_path, "--target", tmp_path / "out", *as_of)

    tasks = rows(warehouse.read(catalog.LEDGER), "nid", "filename")
    assert tasks[0] == (11, f"{staging_dir}/{make_report_name()}.gz")
    [part_file] = tmp_path.glob("out/20240130/edition-2/county_coverage_20240130/*.gz")
    lines = gzip.decompress(part_file.read_bytes()).decode().splitlines()
    assert lines[1] == "2024-01-30 00:00:00,North,Hill,4,2,1,0,0.5,0"


def test_registered_queries_run_by_name(spark, data_dir, tmp_path):
    assert {
        "county_rival_report",
        "ingest_bundles",
    } <= queries.get_query_registry().keys()
    assert not {"read_table", "new_warehouse"} & queries.get_query_registry().keys()
    target = str(tmp_path / "out")
    main(
        [
            "query",
            "--name",
            "county_cell_counts",
            "--tables",
            data_dir,
            "--target",
            target,
        ]
    )
    assert spark.read.parquet(target).count() > 0
    with pytest.raises(SystemExit, match="one of"):
        main(["query", "--name", "unknown", "--tables", data_dir, "--target", target])


def test_discovery_on_mounted_servers_with_imported_ledger(warehouse, tmp_path, capsys):
    def make_bundle_name(minute: int) -> str:
        return f"TD-LTE_MRO_HUAWEI_OMC1_2024013010{minute}00_1.zip"

    folder = tmp_path / "mounts/11/export/mr/20240130"
    folder.mkdir(parents=True)
    for minute in (15, 30):
        (folder / make_bundle_name(minute)).write_text("report")
    (tmp_path / "servers.csv").write_text("11,,HUAWEI,,,,,,MR,/export/mr,PASV")
    dispatched_tasks = [
        (11, f"/stage/20240130/11/{make_bundle_name(15)}", START, START, START, START)
    ]
    pq.write_table(
        make_arrow_table("filelist", dispatched_tasks), tmp_path / "filelist.parquet"
    )

    common_args = ["--warehouse", warehouse.root, "--as-of", "2024-01-30T11:20"]
    main(["adopt", *common_args, "--tables", str(tmp_path), "--table", "filelist"])
    input_args = [
        "--files",
        str(tmp_path / "mounts"),
        "--registry",
        str(tmp_path / "servers.csv"),
    ]
    main(["discover", *common_args, *input_args])

    assert capsys.readouterr().out == "dispatched 1 files\n"
    work_list_df = warehouse.read(catalog.WORK_LISTS["bundle"])
    assert rows(work_list_df, "nid", "source_path") == [
        (11, f"/export/mr/20240130/{make_bundle_name(30)}")
    ]
    main(["ingest-dispatched", *common_args, "--files", str(tmp_path)])
    assert capsys.readouterr().out == "finished 0 archives; 1 have not landed\n"

    (folder / make_bundle_name(45)).write_text("report")
    main(
        [
            "hourly-cycle",
            *common_args,
            "--mounts",
            *input_args[1:],
            "--files",
            str(tmp_path),
        ]
    )
    assert capsys.readouterr().out.startswith("dispatched 1 files\nfinished 0 archives")
    main(
        [
            "stream-ingest",
            *common_args,
            "--files",
            str(tmp_path),
            "--dispatched",
            "--once",
        ]
    )
    assert rows(read_ledger(warehouse), "count(*)", "count(taskbegin)") == [(3, 3)]


def test_jdbc_round_trip_enforces_declared_schema(warehouse, monkeypatch):
    # Spark's JDBC calls are mocked, so no database is needed and the URL is a placeholder.
    url, written_dfs = "jdbc:none:counters", {}
    source_df = counters(make_counter(5)).withColumn("rsrp_count_cmcc", lit(5.0))
    monkeypatch.setattr(DataFrameReader, "jdbc", lambda *args, **kwargs: source_df)
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda self, *args, **kwargs: written_dfs.update({args: self._df}),
    )
    common_args = ["--warehouse", warehouse.root, "--table", "cmpcounter"]
    main(["adopt", *common_args, "--jdbc-url", url])
    main(["to-database", *common_args, "--to-jdbc-url", url, "--days", "20240130"])

    assert dict(written_dfs[url, "cmpcounter"].dtypes) == CSV_LAYOUTS["cmpcounter"]
    assert rows(written_dfs[url, "cmpcounter"], "rsrp_count_cmcc") == [(5,)]
