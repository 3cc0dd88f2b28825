"""Check that late counters revise closed hours exactly once without modifying published data."""

from datetime import timedelta

from radiocov.catalog import CLOSED_HOURS, LATE_COUNTERS, REVISED_HOURS
from radiocov.cli import main
from radiocov.plans.revisions import read_final_hours, revise_hours
from radiocov.streaming.hours import select_hourly_measures
from tests.builders import START, make_counter, counters
from tests.compare import rows

NEXT_DAY = START + timedelta(days=1)


def test_only_days_with_new_late_rows_are_revised(warehouse, meanwhile, capsys):
    def append_late_rows(*records: dict) -> None:
        warehouse.append(LATE_COUNTERS, counters(*records))

    def read_totals() -> list[tuple]:
        columns = (
            "day(hour_start)",
            "samples",
            "late_rows",
            "published_rate",
            "coverage_rate",
        )
        return rows(read_final_hours(warehouse), *columns)

    assert revise_hours(warehouse) == [] and read_totals() == []
    warehouse.append(
        CLOSED_HOURS,
        select_hourly_measures(counters(make_counter(8, None, starttime=START))),
    )
    published_folders = warehouse.folders(CLOSED_HOURS)

    append_late_rows(
        *[make_counter(4, 4, starttime=START)] * 2,
        make_counter(None, None, starttime=NEXT_DAY)
    )
    meanwhile(lambda: append_late_rows(make_counter(4, 1, starttime=NEXT_DAY)))
    assert revise_hours(warehouse) == ["2024-01-30", "2024-01-31"]
    assert read_totals() == [(30, 16, 2, 1.0, 0.5), (31, 0, 1, None, None)]

    first_day_folders = warehouse.folders(REVISED_HOURS, ["2024-01-30"])
    main(["revise-hours", "--warehouse", warehouse.root])
    assert capsys.readouterr().out == "revised days: 2024-01-31\n"
    assert read_totals() == [(30, 16, 2, 1.0, 0.5), (31, 4, 2, None, 0.75)]
    assert revise_hours(warehouse) == []
    assert warehouse.folders(REVISED_HOURS, ["2024-01-30"]) == first_day_folders
    assert warehouse.folders(CLOSED_HOURS) == published_folders
