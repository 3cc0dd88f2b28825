"""Coverage analyses of cells, counties and carriers."""

from pyspark.sql import DataFrame, SparkSession

from radiocov.analysis import cells, counties, trends
from radiocov.sources.tables import read_table


def _read_with_inventory(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, table_name), read_table(
        spark, data_dir, "eutrancell_res"
    )


def worst_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five weak-coverage cells with the most weak samples per county and day."""
    return trends.worst_cells(*_read_with_inventory(spark, data_dir, "cmpcounter"))


def persistent_weak_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells with weak coverage for three or more consecutive days."""
    return trends.persistent_weak_cells(read_table(spark, data_dir, "cmpcounter"))


def coverage_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a cell's coverage fell well below its trailing seven-day baseline."""
    return trends.coverage_drops(read_table(spark, data_dir, "cmpcounter"))


def sector_layer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells with the highest and lowest coverage rate in each base station sector."""
    return trends.sector_layer_gaps(read_table(spark, data_dir, "cmpcounter"))


def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each cell by whether it is dropped, missing or double-counted in county reports."""
    return trends.inventory_reconciliation(
        *_read_with_inventory(spark, data_dir, "cmpcounter")
    )


def monthly_coverage_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each operator's monthly coverage to county, city and network level."""
    return counties.monthly_coverage_hierarchy(
        *_read_with_inventory(spark, data_dir, "cmpcounter")
    )


def carrier_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities where each carrier was measured, with first and last seen dates."""
    return counties.carrier_footprint(
        *_read_with_inventory(spark, data_dir, "cmpcounter")
    )


def county_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of samples with overlapping coverage per county and day."""
    return counties.county_overlap(*_read_with_inventory(spark, data_dir, "ue_samples"))


def county_carrier_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's reach and signal strength per county."""
    return counties.county_carrier_coverage(
        *_read_with_inventory(spark, data_dir, "ue_samples")
    )


def distinct_handsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct handset connections per county, in total and with weak coverage."""
    return counties.distinct_handsets(
        *_read_with_inventory(spark, data_dir, "ue_samples")
    )


def corrected_cell_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cell coverage under the corrected rules and flag changed competitor grades."""
    return cells.corrected_cell_coverage(read_table(spark, data_dir, "ue_samples"))


def level_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5th (cell-edge), 50th and 95th percentiles of serving RSRP per cell and day."""
    return cells.level_percentiles(read_table(spark, data_dir, "ue_samples"))


def path_loss_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of serving RSRP on log distance for each cell."""
    return cells.path_loss_fit(read_table(spark, data_dir, "ue_samples"))


def weak_spot_gsm_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise GSM availability and the main GSM carrier for each cell's weak LTE samples."""
    return cells.weak_spot_gsm_cover(read_table(spark, data_dir, "ue_samples"))
