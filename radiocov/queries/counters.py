"""Queries that build the counter and detail tables from parsed samples."""

from pyspark.sql import DataFrame, SparkSession

from radiocov.config import LEGACY_RULES, Rules
from radiocov.operators import counters, detail, rollups
from radiocov.sources.tables import read_table


def serving_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's serving-cell codes and strongest GSM neighbour for allowlisted stations."""
    samples_df = read_table(spark, data_dir, "ue_samples")
    allowlist_df = read_table(spark, data_dir, "enb_sp")
    return detail.filter_by_allowlist(detail.serving_detail(samples_df), allowlist_df)


def neighbour_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per neighbour measurement."""
    return detail.neighbour_detail(read_table(spark, data_dir, "ue_samples"))


def serving_counters(
    spark: SparkSession, data_dir: str, rules: Rules = LEGACY_RULES
) -> DataFrame:
    """Count covered, weak and overlapping-coverage samples per document and cell."""
    return counters.serving_counters(read_table(spark, data_dir, "ue_samples"), rules)


def neighbour_counters(
    spark: SparkSession, data_dir: str, rules: Rules = LEGACY_RULES
) -> DataFrame:
    """Count how often each neighbour's RSRP is close to the serving cell's, per document."""
    return counters.neighbour_counters(read_table(spark, data_dir, "ue_samples"), rules)


def best_per_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's maximum RSRP per operator, both as used by the counters and as measured."""
    return counters.get_best_level_per_operator(
        read_table(spark, data_dir, "ue_samples")
    )


def operator_counters(
    spark: SparkSession, data_dir: str, rules: Rules = LEGACY_RULES
) -> DataFrame:
    """Aggregate own-network and competitor RSRP sums and counts per document and cell."""
    return counters.operator_counters(read_table(spark, data_dir, "ue_samples"), rules)


def carrier_sets(
    spark: SparkSession, data_dir: str, rules: Rules = LEGACY_RULES
) -> DataFrame:
    """Collect the distinct carriers measured per document and cell, grouped by operator."""
    return counters.carrier_sets(read_table(spark, data_dir, "ue_samples"), rules)


def neighbour_operator_counters(
    spark: SparkSession, data_dir: str, rules: Rules = LEGACY_RULES
) -> DataFrame:
    """Return each neighbour's RSRP totals, weak-sample counts and operator per document and cell."""
    return counters.neighbour_operator_counters(
        read_table(spark, data_dir, "ue_samples"), rules
    )


def carrier_counters(
    spark: SparkSession, data_dir: str, rules: Rules = LEGACY_RULES
) -> DataFrame:
    """Aggregate each sample's strongest neighbour on each carrier, per document and cell."""
    return counters.carrier_counters(read_table(spark, data_dir, "ue_samples"), rules)


def neighbour_rollup(
    spark: SparkSession, data_dir: str, rules: Rules = LEGACY_RULES
) -> DataFrame:
    """Roll up the per-neighbour counters by day and by month."""
    samples_df = read_table(spark, data_dir, "ue_samples")
    return rollups.union_daily_and_monthly(
        rollups.daily_neighbour_totals(samples_df, rules)
    )


def top_neighbours(
    spark: SparkSession, data_dir: str, rules: Rules = LEGACY_RULES
) -> DataFrame:
    """Return the ten most frequently measured neighbours per cell and day."""
    samples_df = read_table(spark, data_dir, "ue_samples")
    return rollups.top_neighbours(rollups.daily_neighbour_totals(samples_df, rules))
