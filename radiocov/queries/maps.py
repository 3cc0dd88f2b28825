"""Queries for sample geolocation and spatial analysis on the 100 m grid."""

from pyspark.sql import DataFrame, SparkSession

from radiocov.analysis import cells, weak_areas
from radiocov.config import LEGACY_RULES, Rules
from radiocov.models import maps
from radiocov.models.positioning import estimate_fingerprint_positions
from radiocov.operators import geo
from radiocov.operators.detail import prune_neighbour_fields
from radiocov.schemas import NEIGHBOUR_ID
from radiocov.sources.tables import read_table


def _read_samples_and_sites(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ue_samples"), read_table(
        spark, data_dir, "enb_sites"
    )


def _load_located_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.get_located_samples(*_read_samples_and_sites(spark, data_dir))


def _load_located_samples_with_neighbours(
    spark: SparkSession, data_dir: str, *neighbour_fields: str
) -> DataFrame:
    samples, sites = _read_samples_and_sites(spark, data_dir)
    return geo.get_located_samples(
        prune_neighbour_fields(samples, *neighbour_fields), sites
    )


def locate_samples(
    spark: SparkSession, data_dir: str, rules: Rules = LEGACY_RULES
) -> DataFrame:
    """Return each sample's position and grid square, or nulls if it cannot be located."""
    located_samples = geo.with_position(
        *_read_samples_and_sites(spark, data_dir), rules
    )
    return located_samples.select("sample_id", "city", "x", "y", "grid_x", "grid_y")


def locate_samples_dithered(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Dither positions within their range and angle quantization steps to avoid ring artefacts."""
    return geo.with_dithered_position(*_read_samples_and_sites(spark, data_dir), seed)


def fingerprint_positioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate positions for samples missing a range or angle, and for holdout samples."""
    return estimate_fingerprint_positions(*_read_samples_and_sites(spark, data_dir))


def grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute own-network coverage per grid square."""
    return geo.grid_coverage(_load_located_samples(spark, data_dir))


def coverage_map_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate own-network RSRP for grid squares with no samples."""
    return maps.fill_coverage_map(
        geo.aggregate_by_square(_load_located_samples(spark, data_dir))
    )


def grid_rival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid squares where own-network coverage is poor and a competitor's is good."""
    return weak_areas.grid_rival_gaps(
        _load_located_samples_with_neighbours(
            spark, data_dir, "ltencearfcn", "ltencrsrp"
        )
    )


def rival_site_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the locations of competitor cells."""
    return maps.estimate_competitor_sites(
        _load_located_samples_with_neighbours(
            spark, data_dir, *NEIGHBOUR_ID, "ltencrsrp"
        )
    )


def rival_survey_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate competitor cells from a measurement campaign and compare with a field survey."""
    campaign_samples = read_table(spark, data_dir, "rival_samples")
    located_samples = geo.get_located_samples(
        campaign_samples, read_table(spark, data_dir, "enb_sites")
    )
    return maps.compute_survey_errors(
        maps.estimate_competitor_sites(located_samples),
        read_table(spark, data_dir, "rival_survey"),
    )


def cell_footprint_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the grid squares each cell serves and how many of them have weak samples."""
    return cells.cell_footprint_area(_load_located_samples(spark, data_dir))


def overshooting_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each cell's traffic that is farther away than the nearest other site."""
    return cells.overshooting_cells(*_read_samples_and_sites(spark, data_dir))


def weak_area_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster weak-coverage grid squares into contiguous areas."""
    return weak_areas.weak_area_clusters(
        weak_areas.weak_squares(_load_located_samples(spark, data_dir))
    )


def new_site_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select well-spaced candidate sites for new stations, prioritized by weak sample count."""
    return weak_areas.new_site_candidates(
        weak_areas.weak_squares(_load_located_samples(spark, data_dir))
    )
