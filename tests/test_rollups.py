"""Check that monthly tables update incrementally, scanning only changed days' period counters."""

from datetime import datetime

import pytest

from radiocov import catalog
from radiocov.operators.counters import neighbour_operator_counters
from radiocov.operators.rollups import (
    monthly_operator_rollup,
    neighbour_rollup,
    top_neighbours,
)
from radiocov.plans.rollups import build_rollups
from radiocov.sources.dated import Table
from tests.builders import (
    CELL,
    NOW,
    OWN,
    make_counter,
    counters,
    entry,
    sample,
    samples,
)
from tests.compare import assert_same_rows, rows

PERIOD_TABLES = catalog.OPERATOR_COUNTERS, catalog.NEIGHBOUR_OPERATOR_COUNTERS


def _write_period_counters(
    warehouse, day: str, *weak_counts, replace: bool = False, eci: int = CELL
) -> None:
    key_fields = {"starttime": datetime.fromisoformat(f"{day}T10:15"), "eci": eci}
    sample_rows = (
        sample(-90, entry(OWN, -120 if weak else -90), **key_fields)
        for weak in weak_counts
    )
    counter_dfs = (
        counters(*(make_counter(10, weak, **key_fields) for weak in weak_counts)),
        neighbour_operator_counters(samples(*sample_rows)),
    )
    with warehouse.update() as update:
        dfs_with_lineage = (catalog.with_lineage(df, NOW) for df in counter_dfs)
        update.write_all(
            dict(zip(PERIOD_TABLES, dfs_with_lineage, strict=True)),
            [day] if replace else [],
        )


@pytest.fixture
def update_months(warehouse, monkeypatch):
    """Provide a function that runs the rollup job and checks it against a full rebuild.

    The function returns the days whose period counters the job scanned.
    """

    def run(days=None) -> list[str]:
        scanned_days, original_scan = set(), Table.scan

        def spy_scan(table, root, folders):
            scanned_days.update(
                folder.split("/")[1][4:] for folder in folders if table in PERIOD_TABLES
            )
            return original_scan(table, root, folders)

        with monkeypatch.context() as patch:
            patch.setattr(Table, "scan", spy_scan)
            assert build_rollups(warehouse, days) == sorted(scanned_days)
        operators_df, neighbours_df = map(warehouse.read, PERIOD_TABLES)
        expected_by_table = {
            catalog.MONTHLY_ROLLUP: monthly_operator_rollup(operators_df),
            catalog.MONTHLY_NEIGHBOURS: neighbour_rollup(neighbours_df, "month"),
            catalog.TOP_NEIGHBOURS: top_neighbours(
                neighbour_rollup(neighbours_df, "day")
            ),
        }
        for table, expected_df in expected_by_table.items():
            assert_same_rows(warehouse.read(table), expected_df.select(*table.layout))
        return sorted(scanned_days)

    return run


def test_new_late_and_replaced_days_match_full_rebuild(warehouse, update_months):
    assert update_months() == []
    for day in ("2024-01-29", "2024-01-30", "2024-02-01"):
        _write_period_counters(warehouse, day, None, None)
    assert len(update_months()) == 3

    _write_period_counters(warehouse, "2024-01-31", 4)
    february_folders = warehouse.folders(catalog.MONTHLY_ROLLUP, ["2024-02-01"])
    assert update_months(["20240131"]) == ["2024-01-31"]
    assert update_months(["20240131"]) == []
    assert warehouse.folders(catalog.MONTHLY_ROLLUP, ["2024-02-01"]) == february_folders

    # January gets a late row for a day that is not passed to the job; February gets a new day.
    _write_period_counters(warehouse, "2024-01-29", 1, eci=CELL + 1)
    _write_period_counters(warehouse, "2024-02-02", 2)
    assert update_months(["20240131", "20240202"]) == ["2024-01-29", "2024-02-02"]

    _write_period_counters(warehouse, "2024-01-31", None, replace=True)
    _write_period_counters(warehouse, "2024-01-29", replace=True)
    assert update_months(["20240131"]) == ["2024-01-29", "2024-01-31"]
    january_df = warehouse.read(catalog.MONTHLY_ROLLUP, ["2024-01-01"])
    assert rows(january_df, "rsrp_count_cmcc", "rsrp_weak_cmcc", "days_reported") == [
        (30, None, 2)
    ]
