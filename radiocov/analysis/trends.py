"""Per-cell trends over time, from the operator counters.

Counters are first aggregated to one row per cell and day, so the size of a per-cell window
partition is bounded by the number of days.
"""

from pyspark.sql import DataFrame

from radiocov.config import RIVAL_LEAD_MARGIN, EFFECTIVE_SAMPLE_THRESHOLD
from radiocov.functions.radio import below_target, coverage_rate, sector_id
from radiocov.functions.sql import literal, named_exprs
from radiocov.operators.inventory import COUNTY_KEY, get_cell_counties

_IS_EFFECTIVE = f"samples > {EFFECTIVE_SAMPLE_THRESHOLD}"


def cell_days(counters: DataFrame, *keys: str) -> DataFrame:
    """Aggregate CMCC ``samples``, ``weak_samples`` and ``coverage_rate`` by day, cell and ``keys``."""
    return (
        counters.groupBy(*named_exprs(report_day="to_date(starttime)"), *keys, "eci")
        .agg(
            *named_exprs(
                samples="coalesce(sum(rsrp_count_cmcc), 0)",
                weak_samples="coalesce(sum(rsrp_weak_cmcc), 0)",
            )
        )
        .select(
            "*", *named_exprs(coverage_rate=coverage_rate("weak_samples", "samples"))
        )
    )


def worst_cells(counters: DataFrame, inventory: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` below-target cells by weak sample count per county and day."""
    county_day_key = ["report_day", *COUNTY_KEY]
    cells = cell_days(counters).join(get_cell_counties(inventory), "eci")
    county_totals = cells.groupBy(*county_day_key).agg(
        *named_exprs(county_weak="sum(weak_samples)")
    )
    # Spark applies the top-N limit within each task before the shuffle.
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(county_day_key)} ORDER BY -weak_samples, eci)"
    return (
        cells.filter(f"{_IS_EFFECTIVE} AND {below_target('coverage_rate')}")
        .select("*", *named_exprs(place=rank_expr))
        .filter(f"place <= {top_n}")
        .join(county_totals, county_day_key)
        .select(
            *county_day_key,
            "place",
            "eci",
            "samples",
            "weak_samples",
            "coverage_rate",
            *named_exprs(county_share="try_divide(weak_samples, county_weak)"),
        )
    )


def persistent_weak_cells(counters: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days when a cell missed the coverage target."""
    # Gaps and islands: the date minus the row number is constant within a run of consecutive days.
    run_id = "unix_date(report_day) - row_number() OVER (PARTITION BY eci ORDER BY report_day)"
    return (
        cell_days(counters)
        .filter(f"samples > 0 AND {below_target('coverage_rate')}")
        .select("*", *named_exprs(run=run_id))
        .groupBy("eci", "run")
        .agg(
            *named_exprs(
                first_day="min(report_day)",
                last_day="max(report_day)",
                run_days="count(*)",
                samples="sum(samples)",
                weak_samples="sum(weak_samples)",
                lowest_rate="min(coverage_rate)",
            )
        )
        .filter(f"run_days >= {min_days}")
        .drop("run")
    )


def coverage_drops(counters: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Find days when a cell's coverage rate fell more than ``RIVAL_LEAD_MARGIN`` below baseline.

    The baseline is the cell's pooled rate over the preceding ``baseline_days`` days.
    """
    baseline_window = f"""OVER (PARTITION BY eci ORDER BY unix_date(report_day)
                       RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"""
    pooled_samples = f"sum(samples) {baseline_window}"
    return (
        cell_days(counters)
        .select(
            "report_day",
            "eci",
            "samples",
            "coverage_rate",
            *named_exprs(
                baseline_samples=pooled_samples,
                baseline_rate=coverage_rate(
                    f"sum(weak_samples) {baseline_window}", pooled_samples
                ),
            ),
        )
        .filter(f"{_IS_EFFECTIVE} AND baseline_samples > {EFFECTIVE_SAMPLE_THRESHOLD}")
        .filter(f"baseline_rate - coverage_rate > {literal(RIVAL_LEAD_MARGIN)}")
    )


def sector_layer_gaps(counters: DataFrame) -> DataFrame:
    """Find the best and worst cell by coverage rate per day in each multi-carrier sector."""
    sort_key = "struct(-coverage_rate, eci)"
    return (
        cell_days(counters, "enbid")
        .filter(_IS_EFFECTIVE)
        .groupBy("report_day", "enbid", *named_exprs(cell_coverage_id=sector_id("eci")))
        .agg(
            *named_exprs(
                cells="count(*)",
                best_eci=f"min_by(eci, {sort_key})",
                best_rate="max(coverage_rate)",
                worst_eci=f"max_by(eci, {sort_key})",
                worst_rate="min(coverage_rate)",
            )
        )
        .filter("cells >= 2")
    )


def inventory_reconciliation(counters: DataFrame, inventory: DataFrame) -> DataFrame:
    """Reconcile the inventory with the counters, returning one row per cell.

    ``status`` flags the cells that the county reports silently drop, miss or double-count.
    """
    inventory_cells = (
        inventory.filter("eci IS NOT NULL")
        .groupBy("eci")
        .agg(
            *named_exprs(
                inventory_rows="count(*)", counties="count(DISTINCT city, country)"
            )
        )
    )
    reported_cells = (
        counters.selectExpr("eci", "enbid", "to_date(starttime) AS report_day")
        .distinct()
        .groupBy("eci")
        .agg(
            *named_exprs(
                stations="count(DISTINCT enbid)",
                days_reported="count(DISTINCT report_day)",
                last_day="max(report_day)",
            )
        )
    )
    latest_day = counters.selectExpr("to_date(max(starttime))").scalar()
    status = """CASE
        WHEN inventory_rows = 0 THEN 'unlisted'
        WHEN stations = 0 THEN 'never_reported'
        WHEN inventory_rows > 1 THEN 'repeated'
        WHEN counties = 0 THEN 'no_county'
        WHEN last_day < latest_day THEN 'silent'
        ELSE 'ok' END"""
    return (
        inventory_cells.join(reported_cells, "eci", "full")
        .fillna(0, ["inventory_rows", "counties", "stations", "days_reported"])
        .withColumn("latest_day", latest_day)
        .selectExpr("* EXCEPT (latest_day)", f"{status} AS status")
    )
