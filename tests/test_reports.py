"""Tests for report thresholds, null rates, and the report publishing and export jobs."""

import gzip
from datetime import date, datetime
from pathlib import Path

import pytest

from radiocov import catalog
from radiocov.config import CORRECTED_RULES, LEGACY_RULES, OUTDOOR
from radiocov.operators import reports, rollups
from radiocov.operators.counters import neighbour_operator_counters
from radiocov.plans import reporting
from radiocov.plans.rollups import build_rollups
from tests.builders import (
    CELL,
    NOW,
    OWN,
    START,
    make_counter,
    counters,
    entry,
    inventory,
    make_inventory_cell,
    sample,
    samples,
)
from tests.compare import assert_same_rows, rows

DAY = START.date()
NEXT_DAY_START = datetime(2024, 1, 31)


def cell_report(*records, rules=LEGACY_RULES):
    return reports.cell_report(
        rollups.daily_operator_rollup(counters(*records), rules), rules
    )


def rival(name: str, weak_count: int | None) -> dict:
    return {
        f"rsrp_count_{name}": 100,
        f"rsrp_weak_{name}_110": weak_count,
        f"rsrp_weak_{name}_113": weak_count,
    }


def test_cell_flags_at_threshold_boundaries(spark):
    result = cell_report(
        make_counter(300, 60, eci=1),
        make_counter(301, 61, eci=2),
        make_counter(400, eci=3),
        make_counter(0, 0, eci=4),
    )
    columns = (
        "eci",
        "efct_cell_cmcc",
        "weak_cell_cmcc",
        "rsrp_coverage_rate_cmcc IS NULL",
    )
    assert rows(result, *columns) == [
        (1, 0, False, False),
        (2, 1, True, False),
        (3, 1, False, True),
        (4, 0, False, True),
    ]


def test_rival_grades(spark):
    records = [
        make_counter(100, 30, eci=1, **rival("chun", 10)),
        make_counter(100, 30, eci=2, **rival("chun", 20)),
        make_counter(100, 20, eci=3, **rival("chun", 1)),
        make_counter(100, 10, eci=4, **rival("chte", 1)),
        make_counter(100, 30, eci=5, **rival("chun", None)),
    ]
    columns = "eci", "opponent_level_113", "opponent_level_113_chun"
    expected = [(1, 1, 1), (2, 0, 0), (3, 0, 0), (4, 2, 0), (5, 0, 0)]
    assert rows(cell_report(*records), *columns) == expected
    assert rows(cell_report(*records, rules=CORRECTED_RULES), *columns)[-1] == (5, 1, 1)


@pytest.mark.parametrize(
    ("rules", "margins"),
    [(LEGACY_RULES, [0.25, None, -0.25]), (CORRECTED_RULES, [-0.25, 0.25, -0.25])],
)
def test_margin_is_true_minimum_only_with_corrected_rules(spark, rules, margins):
    result = cell_report(
        make_counter(100, 50, eci=0, **rival("chun", 75), **rival("chte", 25)),
        make_counter(100, 50, eci=1, **rival("chun", 75)),
        make_counter(100, 50, eci=2, **rival("chte", 25)),
        rules=rules,
    )
    assert rows(result, "eci", "opponent_coverage_rate_min") == list(enumerate(margins))
    county_df = reports.county_rival_report(
        result, inventory(make_inventory_cell(1)), rules
    )
    assert rows(county_df, "opponent_coverage_113_min") == [(margins[1],)]


def test_corrected_rollup_merges_legacy_and_json_carrier_sets(spark):
    counters_df = counters(
        make_counter(
            1, arfcn_str="{'None': {'NIL'}, '1': {'400', '1650'}}", rsrp_maxavg_cmcc=-90
        ),
        make_counter(2, arfcn_str='{"0":["38400"],"1":["400"]}', rsrp_maxavg_cmcc=-170),
    )
    daily_df = rollups.daily_operator_rollup(counters_df, CORRECTED_RULES)
    assert rows(
        daily_df, "rsrp_count_cmcc", "rsrp_weak_cmcc", "arfcn_str", "rsrp_maxavg_cmcc"
    ) == [(3, 0, '{"0":["38400"],"1":["1650","400"],"None":["NIL"]}', -260)]


def test_county_reports_fan_out_on_duplicate_inventory_rows(spark):
    cells_df = cell_report(
        make_counter(400, 200), make_counter(10, 1, eci=2), make_counter(10, 1, eci=3)
    )
    inventory_df = inventory(
        make_inventory_cell(cover_type=OUTDOOR),
        make_inventory_cell(cover_type=OUTDOOR),
        make_inventory_cell(cover_type=f"{OUTDOOR} "),
        make_inventory_cell(atu_database=None),
        make_inventory_cell(eci=None),
        make_inventory_cell(eci=2, country=None),
    )
    assert_same_rows(
        reports.county_coverage(cells_df, inventory_df).drop("starttime", "city"),
        [("Hill", 1200, 600, 3, 3, 0.5, 2), (None, 10, 1, 1, 0, 0.9, 0)],
    )
    rivals_df = reports.county_rival_report(cells_df, inventory_df)
    assert rows(rivals_df, "country", "sum_base_cell_cmcc", "sum_mro_cell_cmcc") == [
        ("Hill", 5, 4)
    ]


def test_rerun_overwrites_existing_day_only_with_replace(warehouse):
    def read_daily_totals():
        return rows(
            warehouse.read(catalog.COUNTY_RIVALS),
            "day(starttime)",
            "sum_rsrp_count_cmcc",
        )

    inventory_df = inventory(make_inventory_cell())
    initial_df = counters(make_counter(1), make_counter(2, starttime=NEXT_DAY_START))
    reporting.build_reports(warehouse, initial_df, inventory_df)
    next_day_folders = warehouse.folders(catalog.CELL_REPORT, ["2024-01-31"])
    updated_df = counters(make_counter(5), make_counter(9, starttime=NEXT_DAY_START))

    reporting.build_reports(warehouse, updated_df, inventory_df, ["20240130"])
    assert read_daily_totals() == [(30, 1), (31, 2)]
    for _ in range(2):
        reporting.build_reports(
            warehouse, updated_df, inventory_df, [DAY], replace=True
        )
        assert read_daily_totals() == [(30, 5), (31, 2)]
    reporting.build_reports(warehouse, counters(), inventory_df, [DAY], replace=True)

    assert all(
        warehouse.days(table) == ["2024-01-31"] for table in catalog.REPORT_TABLES
    )
    assert warehouse.folders(catalog.CELL_REPORT, ["2024-01-31"]) == next_day_folders


def test_report_tables_are_published_atomically(warehouse):
    inventory_df = inventory(make_inventory_cell())
    failing_df = inventory_df.repartition(1).filter(
        "assert_true(eci < 0, 'inventory is down') IS NULL"
    )
    with pytest.raises(Exception, match="inventory is down"):
        reporting.build_reports(warehouse, counters(make_counter(1)), failing_df, [DAY])
    assert warehouse.unlisted_folders(catalog.DAILY_ROLLUP)
    assert [warehouse.read(table).count() for table in catalog.REPORT_TABLES] == [0] * 4

    reporting.build_reports(warehouse, counters(make_counter(1)), inventory_df, [DAY])
    assert [warehouse.read(table).count() for table in catalog.REPORT_TABLES] == [1] * 4


def test_exports_round_trip_and_are_replaced_on_rerun(spark, warehouse, tmp_path):
    county_names = ["甲区", ' a,"b"\\ ', "two\nlines", "", None]
    inventory_df = inventory(
        *(make_inventory_cell(country=name) for name in county_names)
    )
    for count in (3, 7):
        counters_df = counters(make_counter(count, 1))
        export_dir = reporting.build_and_export(
            warehouse, counters_df, inventory_df, "20240130", str(tmp_path)
        )
        cells_df = reporting.read_export(spark, str(tmp_path), DAY, "cell_report")
        assert rows(cells_df, "rsrp_count_cmcc") == [(count,)]
    for name, table in reporting.EXPORT_TABLES.items():
        exported_df = reporting.read_export(spark, str(tmp_path), DAY, name)
        assert rows(exported_df) == rows(warehouse.read(table))
    [part_file] = Path(export_dir).glob("cell_report_20240130/*.csv.gz")
    assert gzip.decompress(part_file.read_bytes()).startswith(b"starttime,enbid,eci,")


def test_export_raises_for_day_without_reports(warehouse, tmp_path):
    with pytest.raises(LookupError, match="2024-01-30"):
        reporting.export_reports(warehouse, DAY, str(tmp_path))


def test_report_day_defaults_to_yesterday():
    assert reporting.report_day(None, NOW) == date(2024, 2, 2)


def test_monthly_tables_stay_consistent_when_days_are_rebuilt(warehouse):
    for start in (START, NEXT_DAY_START):
        samples_df = samples(sample(-90, entry(OWN, -100), starttime=start))
        with warehouse.update() as update:
            for table, df in (
                (
                    catalog.NEIGHBOUR_OPERATOR_COUNTERS,
                    neighbour_operator_counters(samples_df),
                ),
                (catalog.OPERATOR_COUNTERS, counters(make_counter(5, starttime=start))),
            ):
                update.write(table, catalog.with_lineage(df, NOW))
        build_rollups(warehouse, [start.date()])
    build_rollups(warehouse, [DAY])

    january = datetime(2024, 1, 1)
    monthly_df = warehouse.read(catalog.MONTHLY_ROLLUP)
    assert rows(monthly_df, "starttime", "rsrp_count_cmcc", "days_reported") == [
        (january, 10, 2)
    ]
    neighbours_df = warehouse.read(catalog.MONTHLY_NEIGHBOURS)
    assert rows(neighbours_df, "starttime", "nc_rsrp_count") == [(january, 2)]
    assert (
        rows(warehouse.read(catalog.TOP_NEIGHBOURS), "eci", "place") == [(CELL, 1)] * 2
    )
