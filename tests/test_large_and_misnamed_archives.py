"""Tests for ranged archive reads and content-based format detection. All corruption is synthetic."""

import gzip
import io
import zipfile
from dataclasses import replace
from functools import partial

import pytest

from radiocov import catalog
from radiocov.plans import ingest
from radiocov.plans.ingest import IngestionJob
from radiocov.plans.recovery import recover
from radiocov.sources import archives as unpacking
from radiocov.sources import containers, stores
from radiocov.sources.folders import read_archive_folder
from tests.builders import (
    NOW,
    archive,
    archives,
    bundle,
    gzip_text,
    make_report_name,
    make_simple_report,
    zip_members,
)
from tests.compare import rows

BUNDLE_NAME = "TD-LTE_MRO_ZTE_OMC1_20240130100000_1.zip"


def _report_member(station: int) -> tuple[str, bytes]:
    return f"{make_report_name(station=station)}.gz", gzip_text(make_simple_report())


def _write_large_sparse_bundle(path, *stations: int) -> None:
    """Write a zip with a 2 GiB gap after the first member. The gap is sparse and uses no disk space."""
    with zipfile.ZipFile(path, "w") as zip_file:
        for index, station in enumerate(stations):
            zip_file.start_dir += (index == 1) << 31
            zip_file.writestr(*_report_member(station))


def _unpack_documents(archive: bytes | str, by_content: bool = False) -> list[tuple]:
    """List and read the archive's members in the current process, without Spark."""
    read_member = partial(unpacking._read_member, unpacking._iter_document_chunks, 3)
    return [
        (name, chunk[-1])
        for _, member, _, *source in unpacking._iter_members(
            "a.zip", False, by_content, None, archive
        )
        for name, *chunk in read_member(member, by_content, *source)
    ]


@pytest.fixture
def stage(tmp_path):
    (tmp_path / "stage/20240130/11").mkdir(parents=True)
    return tmp_path / "stage/20240130/11"


@pytest.fixture
def ingestion(warehouse):
    return IngestionJob(warehouse, NOW, counter_tables=[catalog.SERVING_COUNTERS])


def _read_station_ids(warehouse) -> list[int]:
    return [
        station
        for (station,) in rows(warehouse.read(catalog.SERVING_COUNTERS), "enbid")
    ]


def test_large_bundles_load_alongside_small_and_corrupt_archives(
    spark, warehouse, ingestion, stage
):
    _write_large_sparse_bundle(stage / BUNDLE_NAME, 1, 2, 3)
    _write_large_sparse_bundle(stage / "misnamed.gz", 4, 5)
    (stage / _report_member(6)[0]).write_bytes(_report_member(6)[1])
    with open(stage / "cut_off.zip", "wb") as corrupt_file:
        corrupt_file.write(zip_members(_report_member(7))[:100])
        corrupt_file.truncate(1 << 31)

    ingestion.run(read_archive_folder(spark, stage.parents[1]))
    assert _read_station_ids(warehouse) == [1, 2, 3, 6]
    assert rows(warehouse.read(catalog.ARCHIVES), "count_if(size_bytes > 2e9)") == [
        (3,)
    ]
    assert recover(ingestion, stage.parents[1]).count() == 2
    assert _read_station_ids(warehouse) == [1, 2, 3, 4, 5, 6]


def test_range_reads_fetch_only_central_directory_and_members(stage, monkeypatch):
    _write_large_sparse_bundle(stage / BUNDLE_NAME, 1, 2, 3)
    read_sizes = []
    original_readinto = stores._RangeReader.readinto
    monkeypatch.setattr(
        stores._RangeReader,
        "readinto",
        lambda *args: read_sizes.append(original_readinto(*args)) or read_sizes[-1],
    )
    documents = _unpack_documents((stage / BUNDLE_NAME).as_uri())
    assert [content.decode() for _, content in documents] == [make_simple_report()] * 3
    assert sum(read_sizes) < 4 << 20


def test_storage_failure_is_not_treated_as_corruption(stage, monkeypatch):
    class FailingFile(io.BytesIO):
        def read_at(self, *args):
            raise OSError("connection reset")

    (stage / BUNDLE_NAME).write_bytes(zip_members(_report_member(1)))
    assert _unpack_documents((stage / "absent.zip").as_uri()) == [(None, None)]
    original_init = stores._RangeReader.__init__

    def init_with_failing_file(reader, *args) -> None:
        original_init(reader, *args)
        reader._file = FailingFile()

    monkeypatch.setattr(stores._RangeReader, "__init__", init_with_failing_file)
    with pytest.raises(stores.StorageError):
        _unpack_documents((stage / BUNDLE_NAME).as_uri())


NESTED_ARCHIVE = zip_members(
    ("folder/", b""),
    ("bare.xml", "one"),
    ("a/wrong.zip", gzip_text("two")),
    (
        "wrong.gz",
        zip_members(("x/first", "three"), ("y/", b""), ("second", gzip_text("four"))),
    ),
    (
        "deep",
        gzip.compress(
            zip_members(
                ("cut", gzip_text("lost")[:-5]), ("z", zip_members(("last", "five")))
            )
        ),
    ),
    ("cut off", gzip.compress(zip_members(("whole", "lost")))[:-2]),
    ("no entries.zip", zip_members()),
    ("empty.gz", b""),
)


@pytest.mark.parametrize("held_bytes", [1 << 20, 10], ids=["held", "streamed"])
def test_detects_format_from_magic_bytes_at_any_depth(monkeypatch, held_bytes):
    monkeypatch.setattr(containers, "_HELD_BYTES", held_bytes)
    monkeypatch.setattr(containers, "_CHUNK_BYTES", 60)
    assert _unpack_documents(NESTED_ARCHIVE, by_content=True) == [
        ("bare.xml", b"one"),
        ("wrong.zip", b"two"),
        ("first", b"three"),
        ("second", b"four"),
        (None, None),
        ("last", b"five"),
        *[(None, None)] * 2,
        ("empty.gz", b""),
    ]


def test_unpacks_deep_nesting_but_rejects_self_containing_archive(monkeypatch):
    payload = b"core"
    for depth in range(1500):
        payload = (
            gzip.compress(payload) if depth % 2 else zip_members((str(depth), payload))
        )
    assert _unpack_documents(payload, by_content=True) == [("0", b"core")]
    monkeypatch.setattr(containers, "_gunzipped", lambda stream: io.BytesIO(payload))
    assert _unpack_documents(payload, by_content=True) == [(None, None)]


@pytest.mark.parametrize("by_content", [False, True])
def test_folder_and_table_sources_unpack_identically(spark, stage, by_content):
    contents = {
        BUNDLE_NAME: NESTED_ARCHIVE,
        "a.gz": gzip_text("six"),
        "b.zip": gzip_text("7"),
        "c.zip": b"",
    }
    for name, content in contents.items():
        (stage / name).write_bytes(content)
    source_dfs = read_archive_folder(spark, stage), archives(
        *(archive(*c) for c in contents.items())
    )
    columns = "member_no", "part_no", "doc_name", "reason", "string(document)"
    from_folder, from_table = (
        rows(unpacking.unpack(df, by_content), *columns) for df in source_dfs
    )
    assert from_folder == from_table and len(from_table) == (12 if by_content else 10)


def test_recovery_loads_misnamed_files_and_keeps_remaining_rejects(
    warehouse, ingestion, monkeypatch
):
    expired_report = make_simple_report(start="2020-01-01T00:00:00")
    inner_zip = zip_members(
        _report_member(3), _report_member(3), (make_report_name(), expired_report)
    )
    members = (
        _report_member(1),
        (make_report_name(station=2), make_simple_report()),
        ("more.gz", inner_zip),
    )
    invalid_members = (
        ("notes.txt", "hello"),
        ("cut.gz", gzip_text("x")[:-3]),
        ("a.gz", gzip_text("")),
    )
    landed = [
        bundle(*members, *invalid_members),
        archive(
            f"{make_report_name('ERICSSON', 4)}.zip", gzip_text(make_simple_report())
        ),
        archive("gone.zip", b""),
    ]
    ingestion.load(archives(*landed))
    assert _read_station_ids(warehouse) == [1]

    recover(ingestion, archives(*landed[:2]))
    monkeypatch.setattr(
        ingest, "list_members", lambda *args: pytest.fail("opened an archive")
    )
    for _ in range(2):
        assert _read_station_ids(warehouse) == [1, 2, 3, 3, 4]
        assert rows(
            warehouse.read(catalog.REJECTS), "member_no", "part_no", "reason"
        ) == [
            (None, None, "bad_archive"),
            (2, 2, "expired"),
            (3, 0, "bad_name"),
            (4, 0, "bad_member"),
            (5, None, "bad_name"),
        ]
        recover(ingestion, archives(*landed[:2]))
        ingestion.load(archives(*landed))


def test_ingestion_supports_content_detection_on_initial_load(warehouse, ingestion):
    misnamed = archive(
        f"{make_report_name('ERICSSON', 4)}.zip", gzip_text(make_simple_report())
    )
    landed_df = archives(
        bundle(_report_member(1), (make_report_name(station=2), make_simple_report())),
        misnamed,
    )
    replace(ingestion, by_content=True).run(landed_df)
    assert (
        _read_station_ids(warehouse) == [1, 2, 4]
        and warehouse.read(catalog.REJECTS).isEmpty()
    )
