"""Validation of upstream file listings, and routing of report files to their staging paths."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from radiocov.config import BACKUP_ROOT, STAGING_ROOT, VENDOR_LAYOUTS
from radiocov.functions.names import (
    extract_timestamp,
    path_contains_date,
    route,
    staging_path,
    parse_timestamp_hour,
)
from radiocov.functions.sql import literal, named_exprs, once, is_in
from radiocov.functions.text import is_digits
from radiocov.functions.times import hour_start
from radiocov.partitioning import join_dimension

_REPORT_KIND = "MRO"

_VALIDATION_STATUS_SQL = f"""CASE
    WHEN NOT contains(file_name, '{_REPORT_KIND}') THEN 'other_kind'
    WHEN NOT endswith(file_name, extension) THEN 'extension'
    WHEN file_hour IS NULL THEN 'stamp'
    WHEN NOT contains(levels[0], date_format(to_date(file_hour), date_format)) THEN 'folder'
    WHEN size(split(file_name, '_')) < 4 THEN 'tokens'
    ELSE 'ok' END"""


def _relative_folders_sql(root: str) -> str:
    """Return SQL for the folder names between ``root`` and a file, or null if it is outside ``root``."""
    prefix = f"(trim(TRAILING '/' FROM {root}) || '/')"
    relative_path = f"substr(folder, length({prefix}) + 1)"
    return f"IF(startswith(folder, {prefix}), split({relative_path}, '/'), NULL)"


def select_sources(df: DataFrame, source_ids: Iterable[str | int] | None) -> DataFrame:
    """Filter to the given source servers, or return all rows if ``source_ids`` is None."""
    return (
        df
        if source_ids is None
        else df.filter(is_in("source_id", map(str, source_ids)))
    )


def get_lookback_days(as_of: datetime, hours: int) -> list[date]:
    """Return the dates spanned by the hour of ``as_of`` and the preceding ``hours - 1`` hours."""
    return sorted({(as_of - timedelta(hours=offset)).date() for offset in range(hours)})


def filter_date_folders(listing: DataFrame, days: Iterable[date]) -> DataFrame:
    """Keep entries whose folder path contains one of the dates. Supports predicate pushdown."""
    return listing.filter(path_contains_date("folder", days))


def with_source(listing: DataFrame, sources: DataFrame) -> DataFrame:
    """Join listed files to their server's root path and folder layout, dropping unknown servers."""
    return join_dimension(
        listing.filter("kind = 'file'"), sources, ["source_id"], spread_by=["file_name"]
    )


def validate_files(listing: DataFrame, sources: DataFrame) -> DataFrame:
    """Validate each file at its vendor's folder depth, adding a ``verdict`` and, if ``ok``, a ``route``.

    Validation is stateless, so it also works on streaming DataFrames and does not deduplicate.
    """
    return (
        with_source(listing, sources)
        .select("*", *named_exprs(levels=_relative_folders_sql("root_path")))
        .filter("size(levels) = depth")
        .select("*", *named_exprs(stamp=extract_timestamp("file_name")))
        .select("*", *named_exprs(file_hour=once(parse_timestamp_hour("stamp"))))
        .select(
            "source_id",
            "folder",
            "file_name",
            "file_hour",
            *named_exprs(verdict=_VALIDATION_STATUS_SQL),
        )
        .select(
            "*", *named_exprs(route=f"IF(verdict = 'ok', {route('file_name')}, NULL)")
        )
    )


def build_file_manifest(listing: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the deduplicated output of :func:`validate_files`."""
    return validate_files(listing, sources).distinct()


def build_work_items(
    listing: DataFrame, sources: DataFrame, staging_root: str = STAGING_ROOT
) -> DataFrame:
    """Build work items from valid reports. ``filename`` is the staging path for ``source_path``."""
    return (
        validate_files(listing, sources)
        .filter("verdict = 'ok'")
        .select(
            *named_exprs(
                filename=staging_path(
                    staging_root, "file_hour", "source_id", "file_name"
                ),
                nid="try_cast(source_id AS bigint)",
                filetime="file_hour",
                route="route",
                source_path="folder || '/' || file_name",
            )
        )
    )


def deduplicate_by_path(files: DataFrame) -> DataFrame:
    """Deduplicate work items by staging path, keeping the smallest ``source_path``."""
    keys = [name for name in files.columns if name != "source_path"]
    return files.groupBy(*keys).agg(*named_exprs(source_path="min(source_path)"))


def filter_last_hours(files: DataFrame, as_of: datetime, hours: int) -> DataFrame:
    """Filter work items to the hour of ``as_of`` and the preceding ``hours - 1`` hours."""
    end_hour = hour_start(literal(as_of))
    return files.filter(
        f"filetime > {end_hour} - INTERVAL {int(hours)} HOURS AND filetime <= {end_hour}"
    )


def filter_by_days(files: DataFrame, days: Iterable[date]) -> DataFrame:
    """Filter work items to those whose ``filetime`` falls on one of the given dates."""
    return files.filter(is_in("to_date(filetime)", days))


def build_backfill_manifest(
    listing: DataFrame,
    managers_by_vendor: Mapping[str, Iterable[str]],
    days: Iterable[date],
    backup_root: str = BACKUP_ROOT,
    staging_root: str = STAGING_ROOT,
) -> DataFrame:
    """List every file in ``<backup_root>/<manager>/<nid>/MRO/<date>`` for the given dates.

    ``managers_by_vendor`` maps each vendor to the manager IDs to include. The date folder must
    match that vendor's date format. File names are not validated.
    """
    days = list(days)
    vendor_conditions = {
        vendor: is_in("get(levels, 0)", map(str, ids))
        for vendor, ids in managers_by_vendor.items()
    }
    date_folder = "get(levels, 3)"
    has_vendor_format = " OR ".join(
        f"(vendor = {literal(vendor)} AND "
        f"{date_folder} = date_format(file_date, '{VENDOR_LAYOUTS[vendor].date_format}'))"
        for vendor in vendor_conditions
    )
    vendor_exprs = [
        f"IF({condition}, {literal(vendor)}, NULL)"
        for vendor, condition in vendor_conditions.items()
    ]
    iso_date = rf"regexp_replace({date_folder}, r'^(\d{{4}})(\d\d)(\d\d)$', '$1-$2-$3')"
    return (
        filter_date_folders(listing, days)
        .filter("source_id IS NULL AND kind = 'file'")
        .select(
            "*", *named_exprs(levels=once(_relative_folders_sql(literal(backup_root))))
        )
        .filter(f"size(levels) = 4 AND get(levels, 2) = '{_REPORT_KIND}'")
        .select(
            "*",
            *named_exprs(
                vendor=f"coalesce({', '.join([*vendor_exprs, 'string(NULL)'])})",
                server="get(levels, 1)",
                file_date=f"try_cast({iso_date} AS date)",
            ),
        )
        .filter(f"{is_digits('server')} AND {is_in('file_date', days)}")
        .filter(has_vendor_format or "false")
        .groupBy(
            *named_exprs(
                source_path="folder || '/' || file_name",
                vendor="vendor",
                nid="try_cast(server AS bigint)",
                file_date="file_date",
                staging_path=staging_path(
                    staging_root, "file_date", "server", "file_name"
                ),
            )
        )
        .agg(*named_exprs(size_bytes="max(size_bytes)"))
    )
