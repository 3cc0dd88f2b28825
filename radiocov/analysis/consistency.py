"""Data quality checks on the operator counters, to run before relying on a day's reports."""

from pyspark.sql import DataFrame

from radiocov.config import CELLS_PER_STATION, RIVALS, RSRP_OFFSET
from radiocov.functions.sql import named_exprs, sum_columns
from radiocov.functions.times import is_late
from radiocov.schemas import CELL_PERIOD

_MAX_RSRP_CODE = 97

# (subset, superset) count columns: the first must not exceed the second.
_SUBSET_COUNT_PAIRS = [
    ("rsrp_weak_cmcc", "rsrp_count_cmcc"),
    ("rsrp_weak_inter_cmcc", "rsrp_count_inter_cmcc"),
    *((f"rsrp_weak_{rival}_113", f"rsrp_weak_{rival}_110") for rival in RIVALS),
    *((f"rsrp_weak_{rival}_110", f"rsrp_count_{rival}") for rival in RIVALS),
]
# Signal level sum columns, each paired with its sample count column.
_LEVEL_SUM_COUNT_PAIRS = [
    ("rsrp_avg_cmcc", "rsrp_count_cmcc"),
    *(
        (f"rsrp_avg_{group}_nume", f"rsrp_count_{group}")
        for group in (*RIVALS, "inter_cmcc")
    ),
]


def counter_consistency(counters: DataFrame) -> DataFrame:
    """Count duplicate, late, station-mismatched and out-of-range counter rows per day."""
    invalid_count_conditions = (
        f"{subset} > coalesce({superset}, 0)"
        for subset, superset in _SUBSET_COUNT_PAIRS
    )
    invalid_level_conditions = (
        f"coalesce({sum_col}, 0) + {RSRP_OFFSET} * coalesce({count_col}, 0) "
        f"NOT BETWEEN 0 AND {_MAX_RSRP_CODE} * coalesce({count_col}, 0)"
        for sum_col, count_col in _LEVEL_SUM_COUNT_PAIRS
    )
    metrics = {
        "counter_rows": "count(*)",
        "repeated_rows": "count(*) - 1",
        "late_rows": f"count_if({is_late('starttime', 'loaded_at')})",
        "foreign_station_rows": f"count_if(eci DIV {CELLS_PER_STATION} != enbid)",
        "impossible_count_rows": f"count_if({' OR '.join(invalid_count_conditions)})",
        "impossible_level_rows": f"count_if({' OR '.join(invalid_level_conditions)})",
    }
    return (
        counters.groupBy(*CELL_PERIOD)
        .agg(*named_exprs(**metrics))
        .groupBy(*named_exprs(report_day="to_date(starttime)"))
        .agg(*sum_columns(metrics))
    )
