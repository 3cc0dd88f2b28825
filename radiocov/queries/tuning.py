"""Queries for handover parameter tuning and antenna alignment."""

from pyspark.sql import DataFrame, SparkSession

from radiocov.analysis import tuning
from radiocov.sources.tables import read_table


def cell_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count handovers and ping-pong handovers for each pair of cells within a station."""
    return tuning.cell_changes(read_table(spark, data_dir, "ue_samples"))


def missed_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cell's weak samples that a stronger own-network neighbour would have covered."""
    return tuning.missed_handovers(read_table(spark, data_dir, "ue_samples"))


def antenna_bearing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each cell's traffic is aligned with its antenna bearing."""
    return tuning.antenna_bearing_audit(read_table(spark, data_dir, "ue_samples"))
