"""Edge cases in the trend, area and ledger analyses that the stored tables may not cover."""

from datetime import date, datetime, timedelta

from radiocov.analysis import cells, counties, operations, trends, tuning
from tests.builders import (
    CELL,
    START,
    make_counter,
    counters,
    entry,
    frame,
    inventory,
    make_inventory_cell,
    sample,
    samples,
)
from tests.compare import assert_same_rows, rows


def test_weak_coverage_streak_spans_month_end_but_not_missing_days(spark):
    days = [START + timedelta(days=offset) for offset in (0, 1, 2, 4, 5)]
    result = trends.persistent_weak_cells(
        counters(*(make_counter(10, 5, starttime=d) for d in days))
    )
    assert rows(result) == [(CELL, date(2024, 1, 30), date(2024, 2, 1), 3, 30, 15, 0.5)]


def test_coverage_drop_baseline_is_seven_calendar_days(spark):
    weak_counts = {0: 400, 1: 0, 8: 200}
    records = (
        make_counter(400, w, starttime=START + timedelta(days=d))
        for d, w in weak_counts.items()
    )
    result = trends.coverage_drops(counters(*records))
    assert rows(result) == [(date(2024, 2, 7), CELL, 400, 0.5, 400, 1.0)]


def test_previous_rate_requires_consecutive_months(spark):
    months = [datetime(2023, 12, 5), datetime(2024, 1, 5), datetime(2024, 3, 5)]
    counters_df = counters(*(make_counter(4, 1, starttime=month) for month in months))
    inventory_df = inventory(make_inventory_cell(), make_inventory_cell(country="Lake"))
    result = counties.monthly_coverage_hierarchy(counters_df, inventory_df).filter(
        "scope = 'county'"
    )
    assert rows(result, "month(month_start)", "country", "previous_rate_cmcc") == [
        (1, "Hill", 0.75),
        (3, "Hill", None),
        (12, "Hill", None),
    ]


def test_carrier_footprint_parses_both_carrier_set_formats(spark):
    carrier_sets = [
        "{'1': {'400'}, 'None': {'NIL', '275'}}",
        '{"1":["400"],"None":["NIL"]}',
        "{}",
        "'7'",
    ]
    counters_df = counters(*(make_counter(arfcn_str=text) for text in carrier_sets))
    result = counties.carrier_footprint(counters_df, inventory(make_inventory_cell()))
    assert rows(result, "operator_label", "freq", "cell_days") == [
        ("1", 400, 1),
        ("None", 275, 1),
    ]


def test_best_gsm_entry_breaks_ties_by_position(spark):
    def make_gsm_entry(rssi, bcch):
        return entry(gsmncellcarrierrssi=rssi, gsmncellbcch=bcch)

    no_bcch = sample(-120, make_gsm_entry(10, None))
    samples_df = samples(
        sample(-120, make_gsm_entry(4, 9), make_gsm_entry(4, 1)),
        no_bcch,
        no_bcch,
        sample(-120, make_gsm_entry(-1, 2)),
    )
    assert rows(cells.weak_spot_gsm_cover(samples_df)) == [(CELL, 4, 3, 8.0, 9)]


def test_latency_percentiles_are_exact_for_subsecond_differences(spark):
    latencies = [1 + n / 1000 for n in range(97)] + [0, 5000, 5000, -1]
    ledger_rows = [
        (1, "a", START, START, START + timedelta(seconds=latency))
        for latency in latencies
    ]
    assert_same_rows(
        operations.ledger_latency(frame("filelist", ledger_rows)),
        [(1, START.date(), 101, 1, 0, 1.048, 1.093, None, None)],
    )


def test_ledger_hours_ignore_daylight_saving(spark):
    def make_ts(hour, minute=0):
        return datetime(2024, 3, 10, hour, minute)

    ledger_df = frame(
        "filelist",
        [
            (
                1,
                "/a/x_20240310010000_123456789012345",
                make_ts(1),
                make_ts(1, 30),
                None,
                make_ts(2, 30),
            ),
            (
                1,
                "/b/x_20240310040000_123456789012345",
                make_ts(4),
                make_ts(4, 10),
                None,
                make_ts(1),
            ),
        ],
    )
    assert rows(operations.delivery_gaps(ledger_df)) == [
        (1, "x_*_123456789012345", make_ts(2), make_ts(3), 2)
    ]
    assert rows(operations.ledger_backlog(ledger_df).drop("nid")) == [
        (make_ts(1), 1, 0, 1),
        (make_ts(2), 0, 1, 0),
        (make_ts(3), 0, 0, 0),
        (make_ts(4), 1, 1, 0),
    ]


def test_cell_changes_are_counted_once_across_hour_boundary(spark):
    eci_by_offset = {-40: 1, -15: 2, 10: 1, 15: 1, 50: 2}
    records = [
        sample(ts=START + timedelta(seconds=offset), eci=eci)
        for offset, eci in eci_by_offset.items()
    ]
    result = tuning.cell_changes(samples(*records, *records))
    assert rows(result.drop("enbid")) == [(1, 2, 1, 0), (2, 1, 1, 1)]


def test_detects_ping_pong_within_one_second(spark):
    eci_by_offset = {100: 1, 400: 2, 700: 1}
    records = [
        sample(ts=START + timedelta(milliseconds=offset), eci=eci)
        for offset, eci in eci_by_offset.items()
    ]
    assert rows(tuning.cell_changes(samples(*records)).drop("enbid")) == [
        (1, 2, 1, 0),
        (2, 1, 1, 1),
    ]


def test_cells_with_few_or_no_angles_are_flagged_low_evidence(spark):
    audit_df = tuning.antenna_bearing_audit(
        samples(sample(eci=1, ltescaoa=2), sample(eci=2))
    )
    expected = [(0, "unknown", True), (1, "ok", True)]
    assert rows(audit_df, "samples", "finding", "low_evidence") == expected


def test_bearing_audit_uses_circular_mean(spark):
    angles = {1: (700, 40), 2: (230, 250), 3: (0, 350)}
    samples_df = samples(
        *(sample(eci=eci, ltescaoa=a) for eci, pair in angles.items() for a in pair)
    )
    assert_same_rows(
        tuning.antenna_bearing_audit(samples_df, min_samples=2).select(
            "deviation_deg", "finding"
        ),
        [(5.0, "ok"), (120.0, "off_axis"), (87.5, "diffuse")],
    )
