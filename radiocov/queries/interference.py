"""Queries for neighbour relations and inter-cell interference."""

from pyspark.sql import DataFrame, SparkSession

from radiocov.analysis import neighbours, outages, pci_plan
from radiocov.sources.tables import read_table


def resolve_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each reported carrier and PCI to an inventory cell."""
    return neighbours.resolve_neighbours(
        read_table(spark, data_dir, "ue_samples"),
        read_table(spark, data_dir, "eutrancell_res"),
        read_table(spark, data_dir, "enb_sites"),
    )


def pci_mod3_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strong co-channel neighbours whose PCI equals the serving cell's modulo 3."""
    samples = read_table(spark, data_dir, "ue_samples")
    return neighbours.pci_mod3_conflicts(
        samples, read_table(spark, data_dir, "eutrancell_res")
    )


def overlap_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of heavily overlapping cells that must be tuned together."""
    samples = read_table(spark, data_dir, "ue_samples")
    return neighbours.overlap_clusters(samples, resolve_neighbours(spark, data_dir))


def interference_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cells by the direct and indirect interference they cause to other cells."""
    return neighbours.interference_rank(resolve_neighbours(spark, data_dir))


def pci_replan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign PCI groups to a local optimum, where no single change reduces collisions."""
    inventory = read_table(spark, data_dir, "eutrancell_res")
    return pci_plan.pci_replan(resolve_neighbours(spark, data_dir), inventory)


def station_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the covered traffic lost in each station's outage and identify its backup cell."""
    return outages.station_outage_impact(
        read_table(spark, data_dir, "ue_samples"),
        resolve_neighbours(spark, data_dir),
        read_table(spark, data_dir, "enb_sites"),
    )
