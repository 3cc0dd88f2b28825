"""Parsing and validation of XML measurement reports.

A report contains one station's measurements for one period::

    <anyRoot>
      <fileHeader startTime="..." endTime="..."/>
      <eNB><measurement>
        <smr>MR.LteScRSRP MR.LteNcRSRP ...</smr>
        <object id="<cell>" MmeUeS1apId="<connection>" TimeStamp="..."><v>51 48 ...</v></object>
      </measurement></eNB>
    </anyRoot>

A section is an ``smr`` element, which lists the field names, plus the objects that follow it. It is
primary if it includes the serving cell's RSRP. Field order differs by vendor, so values are always
resolved by name. The ``eNB`` and ``measurement`` wrapper elements are ignored.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiocov.functions.names import station_id
from radiocov.functions.sql import let, named_exprs, record
from radiocov.functions.text import parse_integer
from radiocov.functions.times import is_retained, parse_iso_time
from radiocov.partitioning import get_default_parallelism, estimate_task_count
from radiocov.sources import xml_scanner
from radiocov.sources.archives import COMPRESSED_BYTES_PER_TASK, read_members
from radiocov.sources.expanding import flat_map_rows
from radiocov.sources.folders import estimate_read_tasks
from radiocov.sources.xml_scanner import PIECE, scan_report, scan_text, text_bytes

ALL_SECTIONS = "array_compact(coalesce(sections, array()) || array(loose))"
"""SQL expression for all sections of a piece, each with the objects contained in that piece."""

_STATUS_EXPR = """CASE
    WHEN piece_no > 0 THEN NULL
    WHEN enbid IS NULL THEN 'bad_name'
    WHEN fault = 'bad_xml' THEN fault
    WHEN period IS NULL THEN 'bad_header'
    ELSE coalesce(fault, 'ok') END"""


def repartition_for_parsing(reports_df: DataFrame) -> DataFrame:
    """Repartition a file listing or small table so that the expensive parsing uses all cores."""
    if num_tasks := estimate_read_tasks(reports_df):
        return reports_df.repartition(num_tasks, "report_id")
    if estimate_task_count(
        reports_df, COMPRESSED_BYTES_PER_TASK
    ) > get_default_parallelism(reports_df):
        return reports_df
    return reports_df.repartition(get_default_parallelism(reports_df), "report_id")


def _clear_sections_unless(parsed: DataFrame, condition: str) -> DataFrame:
    """Null out ``totals``, ``sections`` and ``loose`` in piece 0 of reports failing ``condition``.

    This also invalidates the ``loose`` objects in those reports' other pieces.
    """
    keep_condition = f"piece_no > 0 OR {condition}"
    content_cols = ("totals", "sections", "loose")
    return parsed.withColumns(
        {name: F.expr(f"IF({keep_condition}, {name}, NULL)") for name in content_cols}
    )


def _with_status(pieces_df: DataFrame, file_name_col: str) -> DataFrame:
    period_expr = record(
        starttime=parse_iso_time("header.starttime"),
        endtime=parse_iso_time("header.endtime"),
    )
    valid_periods_expr = f"""filter(transform(headers, header -> {period_expr}),
                         period -> period.starttime IS NOT NULL AND period.endtime IS NOT NULL)"""
    metadata_exprs = {
        "enbid": "enbid",
        "starttime": "period.starttime",
        "endtime": "period.endtime",
    }
    valid_metadata_exprs = {
        name: f"IF(status = 'ok', {expr}, NULL)"
        for name, expr in metadata_exprs.items()
    }
    validation_expr = let(
        record(status="status", **valid_metadata_exprs),
        enbid=station_id(file_name_col),
        period=f"try_element_at({valid_periods_expr}, -1)",
        status=_STATUS_EXPR,
    )
    validated_df = pieces_df.selectExpr(
        f"* EXCEPT ({file_name_col}, fault, headers, text_bytes)",
        f"inline(array({validation_expr}))",
    )
    return _clear_sections_unless(validated_df, "status = 'ok'")


def parse_reports(reports_df: DataFrame) -> DataFrame:
    """Replace ``file_name`` and ``xml_text`` (or ``uri``) with a ``status`` and the parsed content.

    The status is ``ok`` or the first applicable error among ``bad_name``, ``bad_xml``,
    ``bad_header``, ``bad_object`` and ``short_row``. ``enbid`` (taken from the file name, because
    the ``eNB`` tag is unreliable), ``starttime``, ``endtime`` and ``sections`` are null unless the
    status is ``ok``. These columns are set in the row with ``piece_no`` 0. A large report has
    additional rows with its ``loose`` objects, which must be ignored unless the report is valid.
    """
    if "uri" in reports_df.columns:
        input_df = reports_df.selectExpr("* EXCEPT (uri, size_bytes)", "uri AS text")
    else:
        input_df = reports_df.selectExpr(
            "* EXCEPT (xml_text)", "binary(xml_text) AS text"
        )
    pieces_df = flat_map_rows(
        input_df, scan_text, ["text"], {"piece_no": "int", **PIECE}, text_bytes
    )
    return _with_status(pieces_df, "file_name")


def has_large_report(reports_df: DataFrame) -> bool:
    """Check, without parsing, whether any report is large enough to produce ``loose`` objects."""
    return not reports_df.filter(
        f"octet_length(xml_text) > {xml_scanner.WHOLE_BYTES}"
    ).isEmpty()


def parse_members(members_df: DataFrame) -> DataFrame:
    """Parse archive members while decompressing them. See ``parse_reports`` for the output."""
    return _with_status(
        read_members(members_df, scan_report, PIECE, text_bytes), "doc_name"
    )


def apply_retention(parsed: DataFrame, as_of: datetime) -> DataFrame:
    """Mark valid reports past the retention period as ``expired`` and clear their sections."""
    status = F.expr(f"IF(NOT {is_retained('starttime', as_of)}, 'expired', status)")
    return _clear_sections_unless(parsed.withColumn("status", status), "status = 'ok'")


def summarize_report_structure(parsed: DataFrame) -> DataFrame:
    """Return each report with its counts of sections, primary sections, objects and value rows."""
    return parsed.filter("piece_no = 0").selectExpr(
        "* EXCEPT (piece_no, totals, sections, loose)",
        "bigint(array_size(sections)) AS sections",
        "bigint(array_size(filter(sections, section -> section.is_primary))) AS primary_sections",
        "totals.*",
    )


def profile_fields(parsed: DataFrame) -> DataFrame:
    """Compute the present count, missing count and value sum for each field of each section.

    A field name that is duplicated within a section resolves to its first position.
    """
    return (
        parsed.selectExpr(
            "report_id", "piece_no", f"explode({ALL_SECTIONS}) AS section"
        )
        .selectExpr(
            "report_id",
            "piece_no",
            "section.section_no",
            "section.is_primary",
            "transform(array_distinct(section.names), name -> "
            "struct(name AS field_name, int(array_position(section.names, name) - 1) AS field_no)"
            ") AS fields",
            "flatten(section.objects.rows) AS rows",
        )
        .selectExpr("* EXCEPT (rows)", "explode_outer(rows) AS row")
        .selectExpr("* EXCEPT (row)", "split(row, ' ') AS values")
        .selectExpr("*", "inline_outer(fields)")
        .select(
            "*", *named_exprs(value=parse_integer("get(values, field_no)", "bigint"))
        )
        .groupBy("report_id", "section_no", "field_name", "field_no", "is_primary")
        .agg(
            *named_exprs(
                present="count(value)",
                missing="count(values) - count(value)",
                value_sum="try_sum(value)",
                is_valid="any(piece_no = 0)",
            )
        )
        .filter("is_valid")
        .drop("is_valid")
    )
