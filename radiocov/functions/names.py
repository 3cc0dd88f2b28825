"""SQL expressions for parsing and building file names and paths.

A report is named ``TD-LTE_MRO_<vendor>_<manager>_<station>_<yyyyMMddHHmmss>.xml`` and a bundle
``TD-LTE_MRO_<vendor>_<manager>_<yyyyMMddHHmmss>[_<part>].zip``.
"""

from collections.abc import Iterable
from datetime import date

from radiocov.config import SINGLE_REPORT_VENDORS
from radiocov.functions.sql import literal, is_in
from radiocov.functions.text import is_digits
from radiocov.functions.times import hour_start

# Matches the last delimited 14-digit token in the middle of a file name.
_STAMP_PATTERN = r"(?s).+_(\d{14})[_.].+"
_DATE_FOLDER_PATTERN = r"/(\d{8})/[^/]+/[^/]+\z"
_TABLE_SUFFIX_PATTERN = r"\.([^./]+)\.csv\z"


def base_name(path: str) -> str:
    return f"substring_index({path}, '/', -1)"


def parent_folder(path: str) -> str:
    """Return the parent folder of a path, without a trailing slash."""
    return f"left({path}, length({path}) - length({base_name(path)}) - 1)"


def _token(filename: str, index: int) -> str:
    return f"get(split({filename}, '_'), {index})"


def station_id(filename: str) -> str:
    """Extract the station id from a report's file name, or null if there is none."""
    token = _token(base_name(filename), 4)
    return f"IF({is_digits(token)}, try_cast({token} AS bigint), NULL)"


def route(filename: str) -> str:
    """Return the work list a file is routed to, based on the vendor in its name."""
    return (
        f"IF({is_in(_token(filename, 2), SINGLE_REPORT_VENDORS)}, 'single', 'bundle')"
    )


def has_extension(filename: str, extension: str) -> str:
    """Check case-insensitively whether a file name ends in ``extension``, which must be lower case."""
    return f"endswith(lower({filename}), {literal(extension)})"


def is_single_report_archive(path: str) -> str:
    """Check whether an archive holds one report. Gzip files always do, regardless of route."""
    return f"({has_extension(path, '.gz')} OR {route(base_name(path))} = 'single')"


def extract_timestamp(filename: str) -> str:
    """Extract the ``yyyyMMddHHmmss`` timestamp from a file name, or null if there is none."""
    return f"nullif(regexp_extract({filename}, {literal(_STAMP_PATTERN)}, 1), '')"


def parse_timestamp_hour(timestamp: str) -> str:
    """Parse a timestamp and truncate it to the hour, or null if invalid. Seconds are not validated."""
    minute = f"try_cast(regexp_replace({timestamp}, '(....)(..)(..)(..)(..)..', '$1-$2-$3 $4:$5')"
    return f"IF(startswith({timestamp}, '0000'), NULL, {hour_start(minute + ' AS timestamp_ntz)')})"


def path_date(path: str) -> str:
    """Extract the date from a staged file's folder, falling back to its file name, then to null."""
    folder = f"regexp_extract({path}, {literal(_DATE_FOLDER_PATTERN)}, 1)"
    folder_date = f"try_cast(regexp_replace(nullif({folder}, ''), '(....)(..)(..)', '$1-$2-$3') AS date)"
    return f"coalesce({folder_date}, to_date({parse_timestamp_hour(extract_timestamp(base_name(path)))}))"


def path_contains_date(path: str, days: Iterable[date]) -> str:
    """Check whether a path contains any of the given days, in either vendor date format."""
    date_strings = (
        text for day in days for text in (f"{day:%Y%m%d}", f"{day:%Y-%m-%d}")
    )
    return f"({' OR '.join(f'contains({path}, {literal(text)})' for text in date_strings) or 'false'})"


def staging_path(root: str, day: str, server: str, filename: str) -> str:
    """Build a file's download path: ``<root>/<yyyyMMdd>/<server>/<filename>``."""
    folder = f"date_format(to_date({day}), 'yyyyMMdd')"
    return f"concat({literal(root.rstrip('/'))}, '/', {folder}, '/', {server}, '/', {filename})"


def table_suffix(path: str) -> str:
    """Extract the table name from a path ending in ``.<table>.csv``, or null if there is none."""
    return f"nullif(regexp_extract({path}, {literal(_TABLE_SUFFIX_PATTERN)}, 1), '')"
