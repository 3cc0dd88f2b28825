"""Uplink interference analysis, based on the cell-level sections of station reports.

Objects in these sections are keyed by ``<cell>:<carrier>:<subframe>`` and match no sample, so
ingestion drops them. In a TDD network, a distant station's downlink leaks into specific uplink
subframes. A subframe that is much noisier than the cell's quietest one indicates such a source.
"""

from pyspark.sql import DataFrame

from radiocov.functions.sql import literal, named_exprs
from radiocov.functions.text import parse_integer, full_match
from radiocov.sources.xml_reports import ALL_SECTIONS

_RECEIVED_INTERFERENCE = literal("LteScRIP")
_SUBFRAME_KEY_SCHEMA = {"eci": "bigint", "earfcn": "int", "subframe": "int"}


def _totals_per_report(parsed: DataFrame) -> DataFrame:
    """Aggregate readings per valid report and subframe, summing them before any shuffle."""
    sections = f"filter({ALL_SECTIONS}, s -> array_contains(s.names, {_RECEIVED_INTERFERENCE}))"
    key_parts = f"IF({full_match('key.cell', '[0-9]+:[0-9]+:[0-9]+')}, split(key.cell, ':'), NULL)"
    key_fields = enumerate(_SUBFRAME_KEY_SCHEMA.items())
    key_exprs = {
        name: f"try_cast(parts[{i}] AS {dtype})" for i, (name, dtype) in key_fields
    }
    # In a large report, only the last chunk has the station and period, and only if the report is valid.
    header_aggs = {name: f"max({name})" for name in ("enbid", "starttime")}
    header_windows = {
        name: f"{agg} OVER (PARTITION BY report_id)"
        for name, agg in header_aggs.items()
    }
    return (
        parsed.selectExpr("report_id", *header_aggs, f"inline({sections})")
        .select(
            "*",
            *named_exprs(
                at=f"int(array_position(names, {_RECEIVED_INTERFERENCE})) - 1"
            ),
        )
        .selectExpr("report_id", *header_aggs, "at", "inline_outer(objects)")
        .selectExpr("*", f"{key_parts} AS parts", "explode_outer(rows) AS row")
        .select(
            "*", *named_exprs(code=parse_integer("get(split(row, ' '), at)", "bigint"))
        )
        .groupBy("report_id", *named_exprs(**key_exprs))
        .agg(
            *named_exprs(
                **header_aggs,
                readings="count(code)",
                total="sum(1BD * code)",
                peak="max(code)",
            )
        )
        .select(
            *named_exprs(**header_windows),
            *_SUBFRAME_KEY_SCHEMA,
            "readings",
            "total",
            "peak",
        )
        .dropna()
    )


def uplink_interference(parsed: DataFrame) -> DataFrame:
    """Aggregate received interference, in raw codes, by day, station, cell, carrier and subframe.

    ``peak_start`` is the earliest period with the maximum reading. ``excess_code`` is the subframe's
    mean minus the lowest subframe mean on the same carrier. Readings are not deduplicated.
    """
    min_mean_code = "min(mean_code) OVER (PARTITION BY report_day, enbid, eci, earfcn)"
    return (
        _totals_per_report(parsed)
        .groupBy(
            *named_exprs(report_day="to_date(starttime)"),
            "enbid",
            *_SUBFRAME_KEY_SCHEMA,
        )
        .agg(
            *named_exprs(
                readings="sum(readings)",
                mean_code="double(sum(total)) / sum(readings)",
                max_code="max(peak)",
                peak_start="min(struct(~peak, starttime)).starttime",
            )
        )
        .select("*", *named_exprs(excess_code=f"mean_code - {min_mean_code}"))
    )
