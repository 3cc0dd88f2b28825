"""Tests for the source registry, file name validation, dispatch and the task ledger."""

from datetime import date, datetime

from radiocov import catalog
from radiocov.operators import manifest
from radiocov.plans import discovery
from radiocov.plans.progress import read_ledger, record_events
from radiocov.sources.folders import list_backup_store, list_mounted_servers
from radiocov.sources.registry import get_active_sources, parse_registry
from radiocov.sources.tables import read_registry_file
from tests.builders import NOW, frame
from tests.compare import assert_same_rows, rows

# The first line has a fake host and credentials to verify that they never appear in the output.
REGISTRY_LINES = [
    '11,"乗,""a""",HUAWEI,m,example.invalid,nobody,not-a-password,21,MR,"/北向,""1""",PASV,extra',
    "12,b,NSN,m,,,,, MR,/nsn/,",
    "12,c,ZTE,m,,,,,MR,/later,PASV",
    "13,d,OTHER,m,,,,,MR,/other,PASV",
    "14,short,ZTE,m,,,,,MR,/short",
    "x5,text id,ZTE,m,,,,,MR,/text,PASV",
]
REMOTE_ROOT = '/北向,"1"'


def registry():
    lines = [
        (line_no, line.encode("gbk"))
        for line_no, line in enumerate(REGISTRY_LINES, start=1)
    ]
    return frame("source_registry", lines)


def listing(*files: tuple):
    return frame("remote_listing", [(*file[:3], "file", *file[3:]) for file in files])


def remote_bundle(stamp: str, folder: str | None = None) -> tuple:
    return (
        "11",
        f"{REMOTE_ROOT}/{folder or stamp[:8]}",
        f"TD-LTE_MRO_HUAWEI_m_{stamp}_1.zip",
    )


def test_parses_registry_lines(spark, tmp_path):
    assert rows(parse_registry(registry())) == [
        (1, "11", "HUAWEI", "MR", REMOTE_ROOT, "PASV", "yyyyMMdd", 1, ".zip"),
        (2, "12", "NSN", " MR", "/nsn/", None, "yyyyMMdd", 2, ".gz"),
        (3, "12", "ZTE", "MR", "/later", "PASV", "yyyy-MM-dd", 1, ".zip"),
        (4, "13", "OTHER", "MR", "/other", "PASV", None, None, None),
    ]
    path = tmp_path / "servers.csv"
    path.write_bytes("\r\n".join(REGISTRY_LINES).encode("gbk"))
    assert_same_rows(read_registry_file(spark, path), registry())


def test_manifest_validates_and_routes_files(spark):
    expected_verdicts = {
        "a_MRO_HUAWEI_20240130101500_1.zip": "ok",
        "a_MRO_NSN_20231231000000_20240130101599.zip": "ok",
        "a_mro_HUAWEI_20240130101500_1.zip": "other_kind",
        "a_MRO_HUAWEI_20240130101500_1.ZIP": "extension",
        "a_MRO_HUAWEI_202401301015000_1.zip": "stamp",
        "a_MRO_HUAWEI_20240130106100_1.zip": "stamp",
        "a_MRO_HUAWEI_20240130101500_20240230000000.zip": "stamp",
        "a_MRO_HUAWEI_20240131101500_1.zip": "folder",
        "MRO_1_20240130101500.zip": "tokens",
    }
    name = "a_MRO_NSN_20240130101500.gz"
    folders = [("12", "/nsn/20240130"), ("12", "/nsn2/20240130/7"), ("13", "/other/1")]
    out_of_scope_files = [(*folder, name) for folder in folders]
    files = [("11", f"{REMOTE_ROOT}/MR-20240130", name) for name in expected_verdicts]
    listing_df = listing(
        *files, *files, *out_of_scope_files, ("12", "/nsn/20240130/7", name)
    )
    result = manifest.build_file_manifest(listing_df, get_active_sources(registry()))
    assert rows(result, "file_name", "verdict") == sorted(
        [*expected_verdicts.items(), (name, "ok")]
    )
    assert rows(result.filter("verdict = 'ok'"), "hour(file_hour)", "route") == [
        (10, "bundle"),
        (10, "single"),
        (10, "single"),
    ]


def test_hourly_discovery_looks_back_across_midnight_and_dispatches_once(warehouse):
    timestamps = [
        "20240202215900",
        "20240202220000",
        "20240203015900",
        "20240203020000",
    ]
    single_file = ("12", "/nsn/20240203/7", "a_MRO_NSN_20240203000000.gz")
    listing_df = listing(
        *map(remote_bundle, timestamps),
        remote_bundle(timestamps[1], "20240202_copy"),
        single_file,
    )

    dispatched_df = discovery.discover(warehouse, listing_df, registry(), NOW)

    assert rows(dispatched_df, "hour(filetime)", "route") == [
        (0, "single"),
        (1, "bundle"),
        (22, "bundle"),
    ]
    assert discovery.discover(warehouse, listing_df, registry(), NOW).isEmpty()
    assert rows(
        warehouse.read(catalog.WORK_LISTS["single"]), "filename", "source_path"
    ) == [(f"/stage/20240203/12/{single_file[2]}", "/".join(single_file[1:]))]
    assert warehouse.read(catalog.WORK_LISTS["bundle"]).count() == 2
    assert (
        rows(warehouse.read(catalog.LEDGER), "tasksend", "taskend") == [(NOW, None)] * 3
    )


def test_catch_up_filters_by_source_and_day_and_defaults_to_one_week(warehouse):
    def run_catch_up(**filters):
        return rows(
            discovery.catch_up(warehouse, listing_df, registry(), NOW, **filters),
            "hours_behind",
        )

    listing_df = listing(
        *map(remote_bundle, ["20240101230000", "20240127010000", "20240127020000"])
    )
    assert run_catch_up(source_ids=[12]) == []
    assert run_catch_up(source_ids=["11"]) == [(167,)]
    assert run_catch_up(days=[date(2024, 1, 27)]) == [(168,)]


def test_backfill_from_local_backup_store(spark, warehouse, tmp_path):
    matching_paths = ["41/411/MRO/20240122/a b", "51/511/MRO/2024-01-22/b"]
    ignored_paths = [
        "41/411/MRO/2024-01-22/c",
        "41/411/MRO/20240123/d",
        "41/411/MRO/20240122/more/e",
        "41/x/MRO/20240122/f",
        "42/421/MRO/20240122/g",
        "51/511/MRO/2024-01-22_old/h",
    ]
    backup_dir = tmp_path / "backup"
    for path in matching_paths + ignored_paths:
        (backup_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (backup_dir / path).write_text("abc")
    managers_by_vendor = {"HUAWEI": ["41"], "ZTE": ["51"]}
    listing_df = list_backup_store(spark, backup_dir)
    backfill_df = discovery.backfill(
        warehouse,
        listing_df,
        managers_by_vendor,
        [date(2024, 1, 22)],
        NOW,
        str(backup_dir),
    )
    staged_paths = [("/stage/20240122/411/a b",), ("/stage/20240122/511/b",)]
    assert rows(backfill_df, "source_path", "size_bytes") == [
        (str(backup_dir / path), 3) for path in matching_paths
    ]
    assert (
        rows(warehouse.read(catalog.WORK_LISTS["bundle"]), "filename") == staged_paths
    )


def test_listing_skips_folders_for_other_dates(spark, tmp_path):
    matching_paths = [
        "mounts/12/nsn/20240130_b/7/empty",
        "backup/51/511/MRO/2024-01-30/empty",
    ]
    for path in (
        *matching_paths,
        "mounts/12/nsn/20240129/20240130/old",
        "backup/51/511/MRO/2024-01-29/old",
    ):
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).touch()
    days = [date(2024, 1, 30)]
    mounted_df = list_mounted_servers(
        get_active_sources(registry()), tmp_path / "mounts", days
    )
    assert rows(mounted_df, "source_id", "folder", "size_bytes") == [
        ("12", "/nsn/20240130_b/7", 0)
    ]
    backup_df = list_backup_store(spark, tmp_path / "backup", days)
    assert rows(backup_df, "folder || '/' || file_name") == [
        (str(tmp_path / matching_paths[1]),)
    ]


def test_events_advance_timestamps_and_only_changes_are_logged(warehouse):
    def make_ts(minute):
        return datetime(2024, 1, 30, 10, minute)

    tasks = [(1, "a", make_ts(0), make_ts(1), make_ts(5), None, "seen")] * 2 + [
        (1, "b", NOW, NOW)
    ]
    warehouse.append(catalog.LEDGER, frame("filelist", tasks))
    folders_before = warehouse.folders(catalog.LEDGER)
    events = [
        ("a", 1, "taskbegin", make_ts(2)),
        ("a", 1, "taskend", make_ts(4)),
        ("a", 1, "paused", make_ts(9)),
        ("a", 2, "taskend", make_ts(9)),
    ]
    for _ in range(2):
        record_events(warehouse, frame("task_events", events))
    assert rows(
        read_ledger(warehouse), "filename", "taskbegin", "taskend", "status"
    ) == [
        *[("a", make_ts(5), make_ts(4), "seen")] * 2,
        ("b", None, None, None),
    ]
    assert warehouse.folders(catalog.LEDGER) == folders_before
    assert rows(warehouse.read(catalog.TASK_STAMPS)) == [events[1]]
