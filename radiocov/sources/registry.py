"""Parser for the upstream server registry: a headerless, GBK-encoded CSV, one server per line."""

from pyspark.sql import DataFrame

from radiocov.config import VENDOR_LAYOUTS, VendorLayout
from radiocov.functions.sql import literal, named_exprs, once
from radiocov.functions.text import decoded, is_digits, split_csv_fields, unquote_field

# Positions of the fields in use. Fields 4 to 7 hold the server's address and credentials, and are
# deliberately never read.
_FIELD_POSITIONS = {
    "source_id": 0,
    "vendor": 2,
    "source_type": 8,
    "root_path": 9,
    "transfer_mode": 10,
}


def _vendor_layout_sql(attribute: str) -> str:
    when_clauses = (
        f"WHEN {literal(vendor)} THEN {literal(getattr(layout, attribute))}"
        for vendor, layout in VENDOR_LAYOUTS.items()
    )
    return f"CASE vendor {' '.join(when_clauses)} END"


def with_vendor_layout(rows: DataFrame) -> DataFrame:
    """Add the vendor's ``date_format``, ``depth`` and ``extension`` (null for unknown vendors)."""
    return rows.select(
        "*",
        *named_exprs(
            **{name: _vendor_layout_sql(name) for name in VendorLayout._fields}
        ),
    )


def parse_registry(lines_df: DataFrame) -> DataFrame:
    """Parse the complete registry lines with a numeric ID and add the vendor's directory layout."""
    field_exprs = {
        name: f"nullif({unquote_field(f'get(fields, {position})')}, '')"
        for name, position in _FIELD_POSITIONS.items()
    }
    return (
        lines_df.select("line_no", *named_exprs(line=decoded("raw_line", "GBK")))
        .select("line_no", *named_exprs(fields=once(split_csv_fields("line"))))
        .filter(f"size(fields) > {max(_FIELD_POSITIONS.values())}")
        .select("line_no", *named_exprs(**field_exprs))
        .filter(is_digits("source_id"))
        .transform(with_vendor_layout)
    )


def get_active_sources(lines_df: DataFrame) -> DataFrame:
    """Return the scannable servers, deduplicated by keeping the first line per ``source_id``."""
    first_entry_expr = (
        "min_by(struct(vendor, root_path, date_format, depth, extension), line_no)"
    )
    return (
        parse_registry(lines_df)
        .groupBy("source_id")
        .agg(*named_exprs(first=first_entry_expr))
        .select("source_id", "first.*")
        .filter("depth IS NOT NULL AND root_path IS NOT NULL")
    )
