"""Tests for WARC archive round trips and file format compatibility. All pages are synthetic."""

import io
import random
import re
import struct
from datetime import UTC, datetime

import duckdb
import pytest
import zstandard
from pyspark.errors import PythonException

from radiocov.llm import frames, queries_sql, warc
from radiocov.llm.queries import archived_pages
from radiocov.llm.tables import TABLE_SCHEMAS, read_corpus_table
from radiocov.llm.warc import (
    BundleConfig,
    fetch_records,
    read_archive,
    read_index,
    restore_pages,
    write_archive,
)
from tests.builders import frame
from tests.compare import assert_matches_sql, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    generate_random_words,
)

CAPTURED_AT = datetime(2024, 2, 3, 1, 20, tzinfo=UTC)
SMALL_BUNDLING = BundleConfig(frame_bytes=4000, bundle_bytes=10_000)


def _pages_df(table):
    return frame(TABLE_SCHEMAS["pages"], table).repartition(3)


@pytest.fixture(scope="module")
def table():
    rng = random.Random(1)
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    bodies = [
        fake_header,
        "é😀",
        *(f"<p>{' '.join(generate_random_words(rng, 80))}</p>" for _ in range(150)),
    ]
    bodies += [bodies[5]] * 80 + bodies[:20]
    rng.shuffle(bodies)
    return [
        (page_id, f"https://example.org/{page_id}?a=%20", body)
        for page_id, body in enumerate(bodies)
    ]


@pytest.fixture
def archive(spark, table, tmp_path):
    write_archive(
        _pages_df(table), tmp_path / "an archive", CAPTURED_AT, SMALL_BUNDLING
    )
    return tmp_path / "an archive"


def test_round_trip_preserves_pages(spark, monkeypatch, table, archive):
    monkeypatch.setattr(warc, "_SPLIT_BYTES", 3000)
    assert rows(restore_pages(spark, archive)) == table
    records = read_archive(spark, archive).collect()
    page_id_by_record = {record.record_id: record.page_id for record in records}
    first_id_by_html = {html: page_id for page_id, _, html in reversed(table)}
    assert len(page_id_by_record) == len(table)
    assert {record.captured_at for record in records} == {"2024-02-03T01:20:00Z"}
    for record in records:
        first_id = first_id_by_html[table[record.page_id][2]]
        expected = (
            ("response", None) if first_id == record.page_id else ("revisit", first_id)
        )
        assert (record.record_type, page_id_by_record.get(record.refers_to)) == expected


def test_bundles_are_seekable_zstandard_and_match_index(spark, table, archive):
    frames_by_bundle = {}
    for path in (archive / "bundles").iterdir():
        data = path.read_bytes()
        frame_count, flags, magic = struct.unpack("<IBI", data[-9:])
        assert (flags, magic) == (0, 0x8F92EAB1)
        stream, frames_by_bundle[path.name] = io.BytesIO(data), []
        for compressed_size, decompressed_size in struct.iter_unpack(
            "<II", data[-9 - 8 * frame_count : -9]
        ):
            frames_by_bundle[path.name].append(
                zstandard.decompress(stream.read(compressed_size))
            )
            assert len(frames_by_bundle[path.name][-1]) == decompressed_size
        assert struct.unpack("<II", stream.read(8)) == (0x184D2A5E, 8 * frame_count + 9)
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .readall()
        )
        assert decompressed == b"".join(frames_by_bundle[path.name])

    index = read_index(spark, archive).collect()
    assert (
        len(index)
        == len(table)
        > sum(map(len, frames_by_bundle.values()))
        > len(frames_by_bundle)
        > 3
    )
    for entry in index:
        record_bytes = frames_by_bundle[entry.bundle][entry.frame][entry.offset :][
            : entry.length
        ]
        header, _, block = record_bytes.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert f"WARC-Record-ID: <{entry.record_id}>".encode() in header
        assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4


def test_fetch_reads_only_requested_frames_and_corruption_raises(spark, table, archive):
    # Corrupt the first frame of every bundle.
    for path in (archive / "bundles").iterdir():
        data = path.read_bytes()
        path.write_bytes(data[:40] + bytes(20) + data[60:])
    requested = (
        read_index(spark, archive).filter("frame > 0 AND page_id % 3 = 0").collect()
    )
    record_ids = [(entry.record_id,) for entry in requested] * 2 + [
        (None,),
        ("unknown",),
    ]
    fetched = fetch_records(frame("record_id string", record_ids), archive)
    assert requested and rows(fetched, "page_id", "string(payload)") == rows(
        (entry.page_id, None if entry.refers_to else table[entry.page_id][2])
        for entry in requested
    )
    with pytest.raises(PythonException, match="ZstdError"):
        read_archive(spark, archive).count()
    path.write_bytes(data[:-1])
    with pytest.raises(PythonException, match="seek table"):
        read_archive(spark, archive).count()


def test_bundle_writes_are_idempotent_on_task_retry(
    spark, monkeypatch, table, tmp_path
):
    original_write_bundles = warc._write_bundles
    first_attempt = {}

    def write_twice(*args):
        original_write_bundles(*args).collect()
        first_attempt.update(
            (path.name, path.read_bytes()) for path in tmp_path.glob("*/bundles/*")
        )
        return original_write_bundles(*args)

    monkeypatch.setattr(warc, "_write_bundles", write_twice)
    write_archive(_pages_df(table), tmp_path / "archive", CAPTURED_AT, SMALL_BUNDLING)
    assert {
        path.name: path.read_bytes() for path in tmp_path.glob("*/bundles/*")
    } == first_attempt
    with pytest.raises(FileExistsError):
        write_archive(_pages_df(table), tmp_path / "archive", CAPTURED_AT)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    table = [(1, "a", "é"), (1, "a", "é"), (4, "c", "abc"), (3, "d", "abc")]
    write_archive(
        _pages_df(table), tmp_path / "archive", CAPTURED_AT, min_revisit_bytes=3
    )
    records = read_archive(spark, tmp_path / "archive")
    assert rows(records, "count(DISTINCT record_id)", "count(payload)") == [(4, 3)]
    assert rows(
        records.filter("record_type = 'revisit'"), "page_id", "payload_bytes"
    ) == [(4, 3)]


def test_url_encoding_prevents_header_injection(spark, tmp_path):
    table = [(1, "http://example.org/é x\r\nPage-ID: 2", "a"), (3, "", "b")]
    write_archive(_pages_df(table), tmp_path / "archive", CAPTURED_AT)
    assert rows(restore_pages(spark, tmp_path / "archive")) == [
        (1, "http://example.org/%C3%A9%20x%0D%0APage-ID:%202", "a"),
        (3, "about:blank", "b"),
    ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 25, -1])
def test_pages_table_with_duplicates_matches_sql(
    spark, monkeypatch, data_dir, tmp_path, broadcast_bytes
):
    monkeypatch.setattr(frames, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    pages = read_corpus_table(spark, data_dir, "pages")
    duplicates = pages.selectExpr(
        "-1 - page_id", "url", "IF(page_id % 2 = 0, html, NULL)"
    )
    pages.union(duplicates).write.parquet(f"{tmp_path}/pages.parquet")
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'"
    )
    assert_matches_sql(
        archived_pages(spark, str(tmp_path)), connection, queries_sql.ARCHIVED_PAGES
    )


def test_handles_edge_case_rows(spark, tmp_path):
    pages = make_edge_case_documents(spark, "payload", "serial").selectExpr(
        "*", "string(NULL) AS url"
    )
    write_archive(
        pages,
        tmp_path / "archive",
        CAPTURED_AT,
        SMALL_BUNDLING,
        id_col="doc_id",
        html_col="text",
    )
    restored = restore_pages(spark, tmp_path / "archive")
    assert rows(restored, "page_id", "html") == rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    revisits = read_archive(spark, tmp_path / "archive").filter(
        "record_type = 'revisit'"
    )
    assert rows(revisits, "page_id", "payload_bytes") == [(None, 0), (2, 0), (4, 18)]


def test_handles_empty_input(spark, tmp_path):
    _pages_df([]).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).collect() == []
