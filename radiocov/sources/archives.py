"""Extract report documents from zip and gzip archives.

A bundle is a zip of ``.gz`` or ``.zip`` members with one report each; a single-report archive is
one such member as a standalone file. Spark cannot read either natively, so extraction uses two
small Arrow stages. The first reads each bundle's central directory, and the second decompresses
the members as streams, so document size is unbounded. The shuffle between the stages distributes a
large bundle across all executors.

For bundles stored as files, only the member offsets are shuffled. Each task then fetches its own
byte ranges, so no task loads a whole bundle and bundle size is unbounded. Bundles stored in a table
are already in memory, so their members are shuffled as compressed bytes.
"""

import hashlib
import io
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from typing import BinaryIO

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from radiocov.functions.names import base_name, is_single_report_archive
from radiocov.functions.sql import named_exprs
from radiocov.partitioning import estimate_task_count
from radiocov.schemas import Layout
from radiocov.sources import containers
from radiocov.sources.containers import Content
from radiocov.sources.expanding import flat_map_rows, get_payload_size
from radiocov.sources.folders import estimate_read_tasks
from radiocov.sources.stores import open_seekable

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_KEYS = ("file_path", "member_no")
"""Key columns of a member. A single-report archive is treated as its own member 0."""

DOCUMENT_KEYS = (*MEMBER_KEYS, "part_no")
"""Key columns of a document. A member can have several documents only with ``by_content``."""

IS_SINGLE = is_single_report_archive("file_path")

# XML expands about 20x and is slow to parse, so keep the compressed input per task small.
COMPRESSED_BYTES_PER_TASK = 16 << 20

_SOURCE_SCHEMA = {"entry": containers.ENTRY, "stored_at": "string", "packed": "binary"}
_MEMBER_SCHEMA = {
    "member_no": "int",
    "member_name": "string",
    "reason": "string",
    **_SOURCE_SCHEMA,
}
_NULL_SOURCE = (None,) * len(_SOURCE_SCHEMA)


def _build_source_fields(archive: bytes | str, entry: dict | None = None) -> tuple:
    """Build the ``_SOURCE_SCHEMA`` fields for an archive (bytes or URI) or one of its entries."""
    if isinstance(archive, str):
        return entry, archive, None
    if entry is None:
        return None, None, archive
    return (
        entry | {"start": 0},
        None,
        archive[entry["start"] : entry["start"] + entry["length"]],
    )


def _iter_members(
    name: str,
    is_single: bool,
    by_content: bool,
    only: list[int] | None,
    archive: bytes | str,
) -> Iterator[tuple]:
    """Yield a ``_MEMBER_SCHEMA`` row per member, limited to the numbers in ``only`` if given."""
    entries, is_whole_archive = [], is_single and not by_content
    if not is_whole_archive:
        try:
            with (
                open_seekable(archive)
                if isinstance(archive, str)
                else io.BytesIO(archive)
            ) as file:
                is_whole_archive = (
                    by_content and only is None and not containers.is_zip(file)
                )
                entries = [] if is_whole_archive else list(containers.directory(file))
        except containers.DAMAGE:
            pass
    if is_whole_archive:
        yield 0, name, None, *_build_source_fields(archive)
    elif all(by_content and path.endswith("/") for path, _ in entries):
        yield 0, name, "bad_archive", *_NULL_SOURCE

    selected_members = range(len(entries)) if only is None else set(only)
    for member_no, (path, entry) in enumerate(entries):
        member_name = containers.base_name(path)
        if path.endswith("/") or member_no not in selected_members:
            continue
        if not (by_content or member_name.lower().endswith((".gz", ".zip"))):
            yield member_no, member_name, "skipped_member", *_NULL_SOURCE
        elif entry is None:
            yield member_no, member_name, "bad_member", *_NULL_SOURCE
        else:
            yield member_no, member_name, None, *_build_source_fields(archive, entry)


def _read_member(
    read: Callable[[Content], Iterable[tuple]],
    width: int,
    name: str,
    by_content: bool,
    entry: dict | None,
    uri: str | None,
    packed: bytes | None,
) -> Iterator[tuple]:
    """Yield ``(name, part_no, piece_no, ...)`` for each chunk that ``read`` produces from a member.

    An unreadable document ends with a row that has a null name, ``piece_no`` 0 and ``width`` nulls.
    """
    extract = (
        containers.extract_documents_by_content
        if by_content
        else containers.extract_document_by_name
    )
    with ExitStack() as stack:

        def open_member() -> BinaryIO:
            length_args = [entry["length"]] if entry else []
            file = (
                stack.enter_context(open_seekable(uri, *length_args))
                if uri
                else io.BytesIO(packed)
            )
            return containers.open_entry(file, entry) if entry else file

        for doc_index, (doc_name, content) in enumerate(extract(open_member, name)):
            part_no = doc_index if by_content else None
            try:
                for chunk in read(content):
                    yield doc_name, part_no, *chunk
            except containers.UnreadableArchiveError:
                yield None, part_no, 0, *[None] * width


def list_members(archives_df: DataFrame, by_content: bool = False) -> DataFrame:
    """Return one row per member without decompressing it. Unusable members have a ``reason``.

    The input must have either ``content`` or a file's ``uri`` and ``size_bytes``. An optional
    ``only_members`` array restricts which members are listed. Formats are detected from file names,
    unless ``by_content`` is set: then magic bytes are used, and every file entry is a member.
    """
    has_uri = "uri" in archives_df.columns
    columns = archives_df.columns
    num_tasks = estimate_read_tasks(archives_df) or estimate_task_count(
        archives_df, COMPRESSED_BYTES_PER_TASK
    )
    arg_exprs = {
        "name": base_name("file_path"),
        "is_single": IS_SINGLE,
        "by_content": str(by_content),
        "only": (
            "only_members" if "only_members" in columns else "CAST(NULL AS array<int>)"
        ),
    }
    partitioned_df = (
        archives_df.repartition(num_tasks, "uri") if has_uri else archives_df
    )
    input_df = partitioned_df.select("*", *named_exprs(**arg_exprs)).drop(
        "only_members"
    )
    input_columns = (*arg_exprs, "uri" if has_uri else "content")
    members_df = flat_map_rows(
        input_df, _iter_members, input_columns, _MEMBER_SCHEMA, get_payload_size
    )
    return members_df.repartition(num_tasks, *MEMBER_KEYS).select(
        "*", *named_exprs(by_content=str(by_content))
    )


def read_members(
    members_df: DataFrame,
    read: Callable[[Content], Iterable[tuple]],
    output_schema: Layout,
    size_func: Callable[[tuple], int],
) -> DataFrame:
    """Apply ``read`` to each document and return its chunks, or a chunk 0 with a failure ``reason``.

    Each chunk starts with its ``piece_no``. Corruption may only be detected at the end of a stream,
    so ``read`` must consume the whole content before yielding chunk 0. When formats are detected
    by name, ``doc_name`` is the member name for a bundled document, and the entry name for a zipped
    single-report archive.
    """
    documents_df = flat_map_rows(
        members_df.selectExpr("*", "member_name AS name", "entry IS NULL AS is_whole"),
        partial(_read_member, read, len(output_schema)),
        ("name", "by_content", *_SOURCE_SCHEMA),
        {"found_name": "string", "part_no": "int", "piece_no": "int", **output_schema},
        size_func,
    )
    inner_name_sql = "IF(is_whole OR part_no IS NOT NULL, found_name, NULL)"
    error_reason_sql = (
        "IF(found_name IS NULL, IF(is_whole, 'bad_archive', 'bad_member'), NULL)"
    )
    return documents_df.selectExpr(
        "* EXCEPT (member_name, is_whole, found_name, reason)",
        f"coalesce({inner_name_sql}, member_name) AS doc_name",
        f"coalesce(reason, {error_reason_sql}) AS reason",
    )


def _iter_document_chunks(content: Content) -> Iterator[tuple]:
    digest = hashlib.sha256()
    size = 0
    last_chunk = b""
    for last_chunk in content():
        digest.update(last_chunk)
        size += len(last_chunk)
    for piece_no, chunk in enumerate(
        content() if size > len(last_chunk) else [last_chunk]
    ):
        yield piece_no, size, digest.hexdigest(), chunk


def unpack(archives_df: DataFrame, by_content: bool = False) -> DataFrame:
    """Extract every ``document`` from the archives. Unreadable input gets a row with a ``reason``.

    Documents are split into chunks of up to 1 MiB, numbered by ``piece_no``. Each chunk carries the
    ``n_bytes`` and ``sha256`` of the whole document.
    """
    output_schema = {"n_bytes": "bigint", "sha256": "string", "document": "binary"}
    return read_members(
        list_members(archives_df, by_content),
        _iter_document_chunks,
        output_schema,
        get_payload_size,
    )


def compute_document_digests(
    archives_df: DataFrame, by_content: bool = False
) -> DataFrame:
    """Return the name, size and SHA-256 of every readable document."""
    first_chunks_df = unpack(archives_df, by_content).filter(
        "reason IS NULL AND piece_no = 0"
    )
    return first_chunks_df.drop("document", "reason", "piece_no")
