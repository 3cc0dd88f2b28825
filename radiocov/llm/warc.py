"""Read and write web archives as seekable Zstandard bundles.

An archive is a directory. ``bundles/*.warc.zst`` hold the records, grouped into independently
compressed frames, and each bundle ends with a seek table. ``index`` is a Parquet table mapping each
record ID to its bundle, frame, and offset within that frame. This lets multiple tasks read one
bundle in parallel, and fetching a record decompresses only one frame.

Tasks read and write bundles through Arrow, so the directory must be on a filesystem it can access.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from radiocov.functions.sql import named_exprs, record
from radiocov.llm.frames import id_column, join_stored, iter_slices, string_column
from radiocov.llm.seekable import FrameWriter, read_frame_offsets, read_frame
from radiocov.llm.warc_records import (
    RECORD_SCHEMA,
    format_record,
    parse_frame,
    parse_record,
    record_id,
)
from radiocov.partitioning import (
    get_default_parallelism,
    salted_join,
    estimate_task_count,
)
from radiocov.sources.expanding import flat_map_rows, get_payload_size
from radiocov.sources.filesystem import Folder, create_folder_atomically
from radiocov.sources.scratch import Scratch, temporary_scratch
from radiocov.sources.stores import resolve_uri

_INDEX = """record_id string, page_id bigint, refers_to string,
            bundle string, frame int, offset bigint, length bigint"""
_SUFFIX = ".warc.zst"
_SPLIT_BYTES = 16 << 20

# Sort order for pages with the same payload: by ID (nulls last), then by URL.
_PRECEDENCE = {"no_id": "page_id IS NULL", "page_id": "page_id", "url": "url"}


@dataclass(frozen=True)
class BundleConfig:
    """Size thresholds and compression level for writing bundles.

    A frame is closed after ``frame_bytes`` of records, and a bundle after ``bundle_bytes`` of
    compressed frames. Larger frames compress better; smaller ones make record lookups cheaper.
    """

    frame_bytes: int = 1 << 20
    bundle_bytes: int = 1 << 30
    level: int = 3


def _record_key(*parts: str) -> str:
    """Return a SQL expression that hashes ``parts`` into a SHA-256 record key."""
    fields = record(**{f"part_{i}": part for i, part in enumerate(parts)})
    return f"unhex(sha2(to_json({fields}), 256))"


def _plan_records(
    pages: DataFrame, min_revisit_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return one row per WARC record, in an order that is deterministic across task retries.

    Each payload is shuffled once, after map-side deduplication within each task.
    """
    dedup_candidates = pages.where(f"size >= {min_revisit_bytes}")
    responses = (
        dedup_candidates.groupBy("content")
        .agg(
            *named_exprs(
                first=f"min({record(**_PRECEDENCE)})", payload="first(payload)"
            )
        )
        .sortWithinPartitions("content")
        .selectExpr("content", "first.page_id", "first.url", "payload")
        .select("*", *named_exprs(key=_record_key("content", "page_id", "url")))
    )
    if min_revisit_bytes > 0:
        small_pages = scratch.keep(pages.where(f"size < {min_revisit_bytes}"))
        keyed_pages = small_pages.select(
            "*", *named_exprs(key=_record_key("content", "page_id", "url", "serial"))
        )
        responses = responses.union(keyed_pages.select(responses.columns))

    digests = scratch.keep(dedup_candidates.drop("payload"))
    originals = digests.groupBy("content").agg(
        *named_exprs(
            count="count(*)", first=f"min({record(**_PRECEDENCE, serial='serial')})"
        )
    )
    originals = scratch.keep(originals.where("count > 1"))
    reference_columns = named_exprs(
        key=_record_key("content", "page_id", "url", "serial"),
        original_key=_record_key("content", "first.page_id", "first.url"),
        original_url="first.url",
    )
    revisits = (
        join_stored(digests, originals, ["content"], spread_by=["serial"])
        .where("serial != first.serial")
        .select("page_id", "url", "size", "sha1", *reference_columns)
        .hint("rebalance", "key")
        .sortWithinPartitions("key")
    )
    metadata_columns = named_exprs(
        size="bigint(length(payload))", sha1="unhex(sha1(payload))"
    )
    responses = responses.select("*", *metadata_columns).drop("content")
    return responses.unionByName(revisits, allowMissingColumns=True)


def _build_frames(
    pages: Iterable[dict], captured_at: str, frame_bytes: int
) -> Iterator[tuple]:
    """Yield each frame's uncompressed content and the index entries for its records."""
    content, entries = bytearray(), []
    for page in pages:
        record_bytes = format_record(page, captured_at)
        original_key = page["original_key"]
        entries.append(
            {
                "record_id": record_id(page["key"]),
                "page_id": page["page_id"],
                "refers_to": original_key and record_id(original_key),
                "offset": len(content),
                "length": len(record_bytes),
            }
        )
        content += record_bytes
        if len(content) >= frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _write_bundles(
    planned: DataFrame, uri: str, captured_at: str, bundling: BundleConfig
) -> DataFrame:
    """Return the index DataFrame, which writes the bundles as a side effect when evaluated.

    Each bundle is written to a temporary file and renamed once complete. Retries are idempotent:
    a retried task writes the same bytes to the same file names, so no record is duplicated.
    """
    index_schema = to_arrow_schema(StructType.fromDDL(_INDEX))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, (fs, folder) = TaskContext.get(), resolve_uri(uri)
        chunks = (
            batch[row_slice].to_pylist()
            for batch in batches
            for row_slice in iter_slices(batch["payload"])
        )
        frames = _build_frames(
            chain.from_iterable(chunks), captured_at, bundling.frame_bytes
        )
        for bundle_index, first_frame in enumerate(frames):
            name = f"{task.partitionId():06}-{bundle_index:04}{_SUFFIX}"
            temp_path = f"{folder}/_{task.taskAttemptId()}-{bundle_index}.open"
            with fs.open_output_stream(temp_path, compression=None) as file:
                writer = FrameWriter(file, bundling.level)
                for content, entries in chain([first_frame], frames):
                    location = {"bundle": name, "frame": writer.add(content)}
                    yield pa.RecordBatch.from_pylist(
                        [entry | location for entry in entries], index_schema
                    )
                    if file.tell() >= bundling.bundle_bytes:
                        break
                writer.finish()
            fs.move(temp_path, f"{folder}/{name}")

    return planned.mapInArrow(write_partition, _INDEX)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    bundling: BundleConfig = BundleConfig(),
    *,
    min_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Atomically create an archive in the new ``folder``, with one record per page.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by SHA-256, since SHA-1 is vulnerable
    to collision attacks. The page with the smallest ID becomes the response record and the others
    become revisit records. Null IDs sort last and ties are broken by URL; among duplicate rows,
    exactly one is the response.

    Null HTML is written as an empty payload, and a page is never split across frames, whatever its
    size. A null or empty URL is written as ``about:blank``; in other URLs, spaces, control characters
    and non-ASCII characters are percent-encoded. Other columns are not stored. Empty input produces
    an archive with no bundles.
    """
    spark = pages.sparkSession
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    normalised = pages.select(
        id_column(id_col).alias("page_id"),
        string_column(url_col).cast("binary").alias("url"),
        coalesce(string_column(html_col), lit("")).cast("binary").alias("payload"),
    )
    metadata_columns = named_exprs(
        size="bigint(length(payload))",
        sha1="unhex(sha1(payload))",
        content="unhex(sha2(payload, 256))",
        serial="monotonically_increasing_id()",
    )
    with create_folder_atomically(spark, folder) as staging_path, temporary_scratch(
        spark
    ) as scratch:
        planned = _plan_records(
            normalised.select("*", *metadata_columns), min_revisit_bytes, scratch
        )
        staging_folder = Folder(spark, staging_path)
        staging_folder.make("bundles")
        index = _write_bundles(
            planned, f"{staging_folder.uri}/bundles", warc_date, bundling
        )
        index.write.parquet(f"{staging_path}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``bundle`` and ``frame``, and its ``offset`` and ``length`` in the frame."""
    return spark.read.schema(_INDEX).parquet(f"{folder}/index")


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = resolve_uri(uri)
    return fs.open_input_file(path)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records without the index, using seek tables to divide bundles into input splits.

    A revisit record has a null ``payload``, and its ``refers_to`` is the ID of the response record.
    A corrupt frame, seek table or payload raises an error.
    """
    archive_uri = Folder(spark, folder).uri

    def compute_splits(name: str) -> Iterator[tuple]:
        with _open_input_file(f"{archive_uri}/bundles/{name}") as file:
            bounds, first = read_frame_offsets(file), 0
        for last in range(1, len(bounds)):
            if bounds[last] - bounds[first] >= _SPLIT_BYTES or last == len(bounds) - 1:
                yield name, bounds[first : last + 1]
                first = last

    def read_split(bundle: str, bounds: list[int]) -> Iterator[tuple]:
        with _open_input_file(f"{archive_uri}/bundles/{bundle}") as file:
            for start, stop in pairwise(bounds):
                yield from parse_frame(read_frame(file, start, stop))

    files = spark.read.load(
        f"{folder}/bundles", format="binaryFile", pathGlobFilter=f"*{_SUFFIX}"
    )
    bundle_names = files.selectExpr("substring_index(path, '/', -1) AS name")
    splits = flat_map_rows(
        bundle_names,
        compute_splits,
        ["name"],
        {"bundle": "string", "bounds": "array<bigint>"},
    )
    repartitioned = splits.repartition(
        estimate_task_count(files, _SPLIT_BYTES), "bundle", "bounds"
    )
    return flat_map_rows(
        repartitioned, read_split, ["bundle", "bounds"], RECORD_SCHEMA, get_payload_size
    )


def fetch_records(
    wanted: DataFrame, folder: str, *, id_col: str = "record_id"
) -> DataFrame:
    """Look up records by ID, reading and decompressing only the frames that contain them.

    Each record is returned once. Null and unknown IDs are ignored.
    """
    archive_uri = Folder(wanted.sparkSession, folder).uri

    def read_records(bundle: str, frame: int, offsets: list[int]) -> Iterator[tuple]:
        with _open_input_file(f"{archive_uri}/bundles/{bundle}") as file:
            content = read_frame(file, *read_frame_offsets(file)[frame : frame + 2])
        return (parse_record(content, offset)[0] for offset in offsets)

    record_ids = wanted.select(string_column(id_col).alias("record_id")).distinct()
    frames = (
        read_index(wanted.sparkSession, folder)
        .join(record_ids, "record_id", "left_semi")
        .repartition(get_default_parallelism(wanted), "bundle", "frame")
        .groupBy("bundle", "frame")
        .agg(*named_exprs(offsets="collect_list(offset)"))
    )
    return flat_map_rows(
        frames, read_records, frames.columns, RECORD_SCHEMA, get_payload_size
    )


def restore_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's ``page_id``, ``url`` and ``html``, resolving revisits to their payload."""
    records = read_archive(spark, folder)
    join_key = named_exprs(holder="coalesce(refers_to, record_id)")
    payloads = records.where("refers_to IS NULL").select(
        *join_key, *named_exprs(html="string(payload)")
    )
    key_counts = read_index(spark, folder).groupBy(*join_key).count()
    pages = records.select("record_id", "page_id", "url", *join_key)
    restored = salted_join(
        pages, payloads, ["holder"], spread_by=["record_id"], counts=key_counts
    )
    return restored.select("page_id", "url", "html")
