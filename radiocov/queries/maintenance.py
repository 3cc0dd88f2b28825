"""Maintenance jobs and data quality checks for the stored counter tables."""

from pyspark.sql import DataFrame, SparkSession

from radiocov import catalog
from radiocov.analysis import consistency
from radiocov.operators.counters import neighbour_operator_counters
from radiocov.plans.redeliveries import upsert_by_arrival_date, read_deduplicated
from radiocov.plans.rollups import build_rollups
from radiocov.queries.workspace import AS_OF, compute_control_totals, new_warehouse
from radiocov.sources.tables import read_table


def upsert_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries by arrival date and return the deduplicated counters.

    One document is retained per station and period.
    """
    warehouse = new_warehouse(spark)
    upsert_by_arrival_date(warehouse, read_table(spark, data_dir, "ue_samples"))
    return read_deduplicated(warehouse)


def publish_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the neighbour and monthly rollups and return row and sample counts per period."""
    warehouse = new_warehouse(spark)
    samples = read_table(spark, data_dir, "ue_samples")
    counters_by_table = {
        catalog.NEIGHBOUR_OPERATOR_COUNTERS: neighbour_operator_counters(samples),
        catalog.OPERATOR_COUNTERS: read_table(spark, data_dir, "cmpcounter"),
    }
    with warehouse.update() as update:
        update.write_all(
            {
                table: catalog.with_lineage(df, AS_OF)
                for table, df in counters_by_table.items()
            }
        )
    build_rollups(warehouse)

    sample_count_columns = {
        catalog.DAILY_NEIGHBOURS: "nc_rsrp_count",
        catalog.MONTHLY_NEIGHBOURS: "nc_rsrp_count",
        catalog.TOP_NEIGHBOURS: "nc_rsrp_count",
        catalog.MONTHLY_ROLLUP: "rsrp_count_cmcc",
    }
    return compute_control_totals(
        warehouse, sample_count_columns, ["table_name", "starttime"], "samples"
    )


def counter_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count counter rows per day that are duplicated, late, out of range or on the wrong station."""
    return consistency.counter_consistency(read_table(spark, data_dir, "cmpcounter"))
