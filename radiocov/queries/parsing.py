"""Queries that expose each stage of parsing archives into samples."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from radiocov.analysis import uplink
from radiocov.functions.sql import named_exprs
from radiocov.functions.times import hour_start, hours_between, is_late
from radiocov.operators import samples
from radiocov.plans.ingest import parse_archive_members
from radiocov.queries.workspace import AS_OF
from radiocov.schemas import SERVING_COLUMNS
from radiocov.sources import xml_reports
from radiocov.sources.archives import (
    DOCUMENT_KEYS,
    IS_SINGLE,
    MEMBER_KEYS,
    compute_document_digests,
    list_members,
)
from radiocov.sources.tables import read_table

_DIGEST_COLUMNS = ("doc_name", "n_bytes", "sha256")
_SAMPLE_KEYS = ("report_id", "object_no")


def _load_parsed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return xml_reports.parse_reports(
        xml_reports.repartition_for_parsing(read_table(spark, data_dir, "xml_reports"))
    )


def _load_parsed_reports_for_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load parsed reports, dropping ``loose`` if none is large to avoid materializing samples."""
    has_large_report = xml_reports.has_large_report(
        read_table(spark, data_dir, "xml_reports")
    )
    return (
        _load_parsed_reports(spark, data_dir)
        if has_large_report
        else _load_parsed_reports(spark, data_dir).drop("loose")
    )


def unpack_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and digest of each readable document in the zip bundles."""
    bundles = read_table(spark, data_dir, "landed_archives").filter(f"NOT {IS_SINGLE}")
    return compute_document_digests(bundles.select("file_path", "content")).select(
        *MEMBER_KEYS, *_DIGEST_COLUMNS
    )


def unpack_singles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and digest of each readable document in the single-report archives."""
    single_report_archives = read_table(spark, data_dir, "landed_archives").filter(
        IS_SINGLE
    )
    return compute_document_digests(single_report_archives.drop("landed_at")).select(
        "file_path", "nid", *_DIGEST_COLUMNS
    )


def unpack_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list the documents in all archives, detecting formats from magic bytes."""
    archives = read_table(spark, data_dir, "landed_archives").select(
        "file_path", "content"
    )
    return compute_document_digests(archives, by_content=True).select(
        *DOCUMENT_KEYS, *_DIGEST_COLUMNS
    )


def late_files(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return usable reports that landed too late for the hourly runs, with the delay in hours."""
    reports = parse_archive_members(
        list_members(read_table(spark, data_dir, "landed_archives")), as_of
    )
    delay_exprs = named_exprs(
        hours_after_start=hours_between(hour_start("starttime"), "landed_at")
    )
    late_reports = reports.filter(
        f"reason IS NULL AND piece_no = 0 AND {is_late('starttime', 'landed_at')}"
    )
    return late_reports.select(
        *MEMBER_KEYS, "enbid", "starttime", "landed_at", *delay_exprs
    )


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each XML report's status and, if valid, its station, period and structure."""
    return xml_reports.summarize_report_structure(_load_parsed_reports(spark, data_dir))


def retention_filter(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the valid reports within the retention period."""
    reports = xml_reports.apply_retention(_load_parsed_reports(spark, data_dir), as_of)
    retained_reports = reports.filter("status = 'ok' AND piece_no = 0")
    return retained_reports.select("report_id", "enbid", "starttime")


def decode_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields declared in each report section and how often they are populated."""
    return xml_reports.profile_fields(_load_parsed_reports(spark, data_dir))


def assemble_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sample in the valid reports, with its neighbour entries as JSON."""
    return samples.assemble_samples(
        _load_parsed_reports_for_samples(spark, data_dir)
    ).select(
        *_SAMPLE_KEYS,
        "starttime",
        "enbid",
        "eci",
        "ue_id",
        "ts",
        "ltescrsrp",
        *named_exprs(
            neighbour_rows="size(neighbours)", neighbours="to_json(neighbours)"
        ),
    )


def dedupe_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained samples and dropped duplicate objects per report and cell."""
    return (
        samples.assemble_samples(_load_parsed_reports_for_samples(spark, data_dir))
        .groupBy("report_id", "eci")
        .agg(*named_exprs(samples="count(*)", dropped_repeats="sum(repeats)"))
    )


def merge_secondary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's serving fields after merging updates from later, secondary sections."""
    assembled_samples = samples.assemble_samples(
        _load_parsed_reports_for_samples(spark, data_dir)
    )
    return assembled_samples.select(*_SAMPLE_KEYS, *SERVING_COLUMNS, "updates")


def extra_serving_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's serving fields beyond the standard twelve, under their source names."""
    extra_fields = samples.extract_extra_serving_fields(
        _load_parsed_reports_for_samples(spark, data_dir)
    )
    return extra_fields.select(
        *_SAMPLE_KEYS, "field_name", "raw_value", "code", "section_no"
    )


def uplink_interference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute received uplink interference per cell, day, carrier and subframe."""
    return uplink.uplink_interference(_load_parsed_reports(spark, data_dir))
