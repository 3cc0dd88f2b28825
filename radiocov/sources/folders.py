"""Readers that expose directories of input files with the schemas of the input tables.

Tasks list the directory tree level by level and read files by path, using PyArrow filesystems.
Unlike Spark's file index, this avoids collecting all paths in one process, prunes unneeded
directories, and includes empty files. Readers return each file's ``uri`` and ``size_bytes`` instead
of its content, so that jobs can filter files before opening them.
"""

import math
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from functools import reduce

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from radiocov.functions.names import base_name, path_contains_date, parent_folder
from radiocov.functions.sql import literal, named_exprs
from radiocov.partitioning import get_default_parallelism
from radiocov.sources.expanding import flat_map_rows, get_payload_size
from radiocov.sources.filesystem import Folder
from radiocov.sources.scratch import materialize, get_result_scratch
from radiocov.sources.stores import URI_PREFIX_PATTERN, resolve_uri

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_SCHEMA = {
    "uri": "string",
    "is_folder": "boolean",
    "size_bytes": "bigint",
    "modified": "timestamp",
}
_BYTES_PER_TASK = 16 << 20
_BACKUP_DATE_LEVEL = 3

# Ledgers and registries store plain paths, without the URI scheme and host.
_PLAIN_PATH = f"regexp_replace(uri, {literal(URI_PREFIX_PATTERN)}, '')"
_MODIFIED_AT = "CAST(modified AS timestamp_ntz)"


def _to_entry_row(uri: str, entry: fs.FileInfo) -> tuple:
    return uri, entry.type == fs.FileType.Directory, entry.size, entry.mtime


def _entries(folder: str) -> Iterator[tuple]:
    """Yield a directory's files and subdirectories, skipping hidden entries as Spark does."""
    filesystem, path = resolve_uri(folder)
    for entry in filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        is_hidden = entry.base_name.startswith(("_", "."))
        if entry.type in (fs.FileType.File, fs.FileType.Directory) and not is_hidden:
            yield _to_entry_row(f"{folder}/{entry.base_name}", entry)


def _stat_file(uri: str) -> list[tuple]:
    filesystem, path = resolve_uri(uri)
    entry = filesystem.get_file_info(path)
    return [_to_entry_row(uri, entry)] if entry.is_file else []


def _read_file_content(uri: str) -> list[tuple]:
    filesystem, path = resolve_uri(uri)
    with filesystem.open_input_file(path) as file:
        if file.size() >= 1 << 31:
            raise OverflowError(
                f"{uri} is larger than the 2 GB that one Spark value can hold"
            )
        return [(file.read(),)]


def _list_files_recursively(
    roots_df: DataFrame, folder_filter: Callable[[int], str] = lambda level: "true"
) -> DataFrame:
    """List the files under each ``uri``, breadth first.

    ``folder_filter`` maps a zero-based level to a SQL predicate for the directories to traverse.
    """
    scratch = get_result_scratch(roots_df.sparkSession)
    level_dfs = []
    folders_df = roots_df.repartition(get_default_parallelism(roots_df), "uri")
    while True:
        should_traverse = f"is_folder AND {folder_filter(len(level_dfs))}"
        entries_df, metrics = scratch.keep_and_measure(
            flat_map_rows(folders_df, _entries, ["uri"], _ENTRY_SCHEMA),
            folders=f"count_if({should_traverse})",
        )
        level_dfs.append(entries_df)
        if not metrics["folders"]:
            return reduce(DataFrame.union, level_dfs).filter("NOT is_folder")
        folders_df = entries_df.filter(should_traverse).select(roots_df.columns)
        folders_df = folders_df.repartition(
            min(metrics["folders"], get_default_parallelism(roots_df)), "uri"
        )


def _create_root_df(spark: SparkSession, folder: str) -> DataFrame:
    root = Folder(spark, folder)
    if not root.exists():
        raise FileNotFoundError(folder)
    return spark.sql(f"SELECT {literal(root.uri)} AS uri")


def _build_date_filter(
    date_level: int, days: Iterable[date] | None
) -> Callable[[int], str]:
    predicate = "true" if days is None else path_contains_date(base_name("uri"), days)
    return lambda level: predicate if level == date_level else "true"


def _to_listing_df(files: DataFrame, source_id_expr: str, path_expr: str) -> DataFrame:
    return files.select(
        *named_exprs(
            source_id=source_id_expr,
            folder=parent_folder(path_expr),
            file_name=base_name("uri"),
            kind="'file'",
            size_bytes="size_bytes",
            owner_name="string(NULL)",
            modified_at=_MODIFIED_AT,
        )
    )


def list_backup_store(
    spark: SparkSession, folder: str, days: Iterable[date] | None = None
) -> DataFrame:
    """List a backup store's files in the ``remote_listing`` schema, optionally only for ``days``."""
    files = _list_files_recursively(
        _create_root_df(spark, folder), _build_date_filter(_BACKUP_DATE_LEVEL, days)
    )
    return _to_listing_df(files, "string(NULL)", _PLAIN_PATH)


def list_mounted_servers(
    sources_df: DataFrame, folder: str, days: Iterable[date] | None = None
) -> DataFrame:
    """List the files in the date directories of servers mounted at ``<folder>/<source_id>``.

    The result has the ``remote_listing`` schema and is limited to ``days``, if given.
    """
    mount_prefix = literal(
        _create_root_df(sources_df.sparkSession, folder).first().uri + "/"
    )
    root_uri_expr = f"{mount_prefix} || source_id || trim(TRAILING '/' FROM root_path)"
    roots_df = sources_df.select("source_id", *named_exprs(uri=root_uri_expr)).dropna()
    remote_path_expr = f"substr(uri, length({mount_prefix} || source_id) + 1)"
    return _to_listing_df(
        _list_files_recursively(roots_df, _build_date_filter(0, days)),
        "source_id",
        remote_path_expr,
    )


def _to_archives_df(files: DataFrame) -> DataFrame:
    server_id_expr = f"try_cast({base_name(parent_folder('uri'))} AS bigint)"
    metadata_cols = named_exprs(
        file_path=_PLAIN_PATH, nid=server_id_expr, landed_at=_MODIFIED_AT
    )
    return files.select(*metadata_cols, "uri", "size_bytes")


def read_archive_folder(
    spark: SparkSession, folder: str, days: Iterable[date] | None = None
) -> DataFrame:
    """List a staging area (``<date>/<nid>/<name>``) for use in place of ``landed_archives``.

    If ``days`` is given, the directories of other dates are pruned.
    """
    return _to_archives_df(
        _list_files_recursively(
            _create_root_df(spark, folder), _build_date_filter(0, days)
        )
    )


def find_task_archives(tasks_df: DataFrame, folder: str) -> DataFrame:
    """Return the tasks' files that exist in the staging area, without listing any directory.

    The result has the same schema as ``read_archive_folder``.
    """
    root_uri = Folder(tasks_df.sparkSession, folder).uri
    uri_prefix = re.match(URI_PREFIX_PATTERN, root_uri)[0]
    uris_df = tasks_df.select(*named_exprs(uri=f"{literal(uri_prefix)} || filename"))
    uris_df = uris_df.filter(f"startswith(uri, {literal(root_uri.rstrip('/') + '/')})")
    uris_df = uris_df.repartition(get_default_parallelism(tasks_df), "uri").distinct()
    return _to_archives_df(
        materialize(flat_map_rows(uris_df, _stat_file, ["uri"], _ENTRY_SCHEMA))
    )


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List counter files for use in place of ``counter_files``.

    Spark writes ``<name>.<table>.csv`` as a directory of part files, so the directory's suffix is
    appended to each part file's ``file_path``.
    """
    part_file_pattern = literal(r"(\.[^./]+\.csv)(/(?:day=[^/]+/)?part-[^/]+)\z")
    file_path_expr = f"regexp_replace({_PLAIN_PATH}, {part_file_pattern}, '$1$2$1')"
    return _list_files_recursively(_create_root_df(spark, folder)).select(
        *named_exprs(file_path=file_path_expr), "uri", "size_bytes"
    )


def read_xml_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List plain XML files for use in place of ``xml_reports``, with the path as ``report_id``."""
    metadata_cols = named_exprs(report_id=_PLAIN_PATH, file_name=base_name("uri"))
    return _list_files_recursively(_create_root_df(spark, folder)).select(
        *metadata_cols, "uri", "size_bytes"
    )


def estimate_read_tasks(files: DataFrame) -> int | None:
    """Estimate the number of tasks needed to read the listed files.

    Return None for a table input, which Spark partitions itself.
    """
    if "uri" not in files.columns:
        return None
    total_bytes = files.selectExpr("coalesce(sum(size_bytes), 0)").first()[0]
    return max(get_default_parallelism(files), math.ceil(total_bytes / _BYTES_PER_TASK))


def with_content(files: DataFrame, content_col: str) -> DataFrame:
    """Read the listed files into the binary column ``content_col``.

    A table input already includes its content and is returned unchanged.
    """
    num_tasks = estimate_read_tasks(files)
    if num_tasks is None:
        return files
    repartitioned_df = files.drop("size_bytes").repartition(num_tasks, "uri")
    return flat_map_rows(
        repartitioned_df,
        _read_file_content,
        ["uri"],
        {content_col: "binary"},
        get_payload_size,
    )
