"""Tests for the counter tables, using hand-computed results and edge-case samples."""

import pytest

from radiocov.config import CORRECTED_RULES, CarrierPlan, Rules
from radiocov.operators import counters, detail, rollups
from radiocov.operators.samples import assemble_samples
from radiocov.schemas import (
    CARRIER_MEASURES,
    NEIGHBOUR_ID,
    NEIGHBOUR_MEASURES,
    NEIGHBOUR_OPERATOR_MEASURES,
    OPERATOR_MEASURES,
    SERVING_MEASURES,
)
from radiocov.sources.xml_reports import parse_reports
from tests.builders import (
    CELL,
    CHTE,
    CHUN,
    OWN,
    STATION,
    entry,
    frame,
    report,
    make_report_name,
    sample,
    samples,
    section,
    make_xml_object,
)
from tests.compare import assert_same_rows, rows

OTHER = CELL + 1
_ = None


@pytest.fixture(scope="module")
def traced(spark):
    xml_text = report(
        section(
            "LteScRSRP LteNcRSRP LteNcEarfcn LteNcPci GsmNcellCarrierRSSI",
            make_xml_object(
                "51 53 38400 1 NIL",
                "51 48 38400 2 20",
                "51 45 1650 3 35",
                "99 45 1825 4 NIL",
            ),
            make_xml_object("31 28 1650 3 NIL", "31 20 9999 5 NIL", ue=2),
            make_xml_object("21 NIL NIL NIL NIL", ue=3),
            make_xml_object("NIL 27 1825 4 NIL", ue=4),
            make_xml_object("10 10 1650 3 NIL"),
            make_xml_object(
                "61 50 1650 3 NIL",
                "61 NIL 1650 6 NIL",
                "61 40 1650 7 NIL",
                "61 NIL 38400 1 NIL",
                ue=5,
                cell=OTHER,
            ),
        )
    )
    parsed_df = parse_reports(frame("xml_reports", [(1, make_report_name(), xml_text)]))
    samples_df = assemble_samples(parsed_df).withColumnRenamed("report_id", "doc_id")
    return spark.createDataFrame(samples_df.toArrow())


def test_serving_counters(traced):
    assert rows(counters.serving_counters(traced), "eci", *SERVING_MEASURES) == [
        (CELL, 2, 4, -320, 1, 1),
        (OTHER, 1, 1, -80, _, _),
    ]


def test_neighbour_counters(traced):
    assert_same_rows(
        counters.neighbour_counters(traced).select(
            "eci", *NEIGHBOUR_ID, *NEIGHBOUR_MEASURES
        ),
        [
            (CELL, 38400, 1, -88, 1, -2, 1, 1, 1, 1, 1),
            (CELL, 38400, 2, -93, 1, 3, 1, 1, 1, 1, 1),
            (CELL, 1650, 3, -209, 2, 9, 1, 2, 2, 1, 2),
            (CELL, 1825, 4, -210, 2, 120, _, 1, 1, 1, 1),
            (CELL, 9999, 5, -121, 1, 11, _, _, 1, _, _),
            (CELL, _, _, _, 1, _, _, _, _, _, _),
            (OTHER, 1650, 3, -91, 1, 11, _, _, 1, _, _),
            (OTHER, 1650, 6, _, 1, _, _, _, _, _, _),
            (OTHER, 1650, 7, -101, 1, 21, _, _, _, _, _),
            (OTHER, 38400, 1, _, 1, _, _, _, _, _, _),
        ],
    )


def test_comparison_counters(traced):
    result = counters.comparison_counters(traced)
    assert rows(result, "eci", *OPERATOR_MEASURES, "rsrp_maxavg_cmcc") == [
        (CELL, -320, 3, -209, -210, 2, 2, 1, 1, 1, _, 1, -88, 1, _, -318),
        (OTHER, -80, 1, -101, _, 1, _, _, _, _, _, _, _, _, _, _),
    ]
    assert rows(result, "eci", "arfcn_str") == [
        (CELL, '{"0":["38400"],"1":["1650"],"2":["1825"],"None":["9999","NIL"]}'),
        (OTHER, '{"0":["38400"],"1":["1650"]}'),
    ]


def test_neighbour_operator_and_carrier_counters(traced):
    per_neighbour_df = counters.neighbour_operator_counters(traced)
    assert_same_rows(
        per_neighbour_df.select(
            "eci", *NEIGHBOUR_ID, *NEIGHBOUR_OPERATOR_MEASURES, "nc_operator"
        ),
        [
            (CELL, 38400, 1, 1, -88, _, _, 0),
            (CELL, 38400, 2, 1, -93, _, _, 0),
            (CELL, 1650, 3, 2, -209, 1, _, 1),
            (CELL, 1825, 4, 1, -96, _, _, 2),
            (CELL, 9999, 5, 1, -121, 1, 1, _),
            (OTHER, 1650, 3, 1, -91, _, _, 1),
            (OTHER, 1650, 7, 1, -101, _, _, 1),
        ],
    )
    assert_same_rows(
        counters.carrier_counters(traced).select(
            "eci", "freq", *CARRIER_MEASURES, "nc_operator"
        ),
        [
            (CELL, 38400, 1, -88, _, _, 0),
            (CELL, 1650, 2, -209, 1, _, 1),
            (CELL, 1825, 1, -96, _, _, 2),
            (CELL, 9999, 1, -121, 1, 1, _),
            (OTHER, 1650, 1, -91, _, _, 1),
        ],
    )


def test_corrected_rules_emit_zero_counts_and_skip_null_levels(traced):
    serving_df = counters.serving_counters(traced, CORRECTED_RULES).filter(
        f"eci = {OTHER}"
    )
    assert rows(serving_df, *SERVING_MEASURES) == [(1, 1, -80, 0, 0)]
    neighbour_df = counters.neighbour_counters(traced, CORRECTED_RULES).filter(
        "ltencearfcn = 1825"
    )
    assert rows(neighbour_df, "nc_rsrpdiff_numerator") == [(6,)]
    operator_df = counters.operator_counters(traced, CORRECTED_RULES).filter(
        f"eci = {OTHER}"
    )
    assert rows(
        operator_df, "rsrp_avg_chun_nume", "rsrp_maxavg_cmcc", "rsrp_count_chte"
    ) == [(-91, -80, 0)]


def test_overlap_requires_four_neighbours_within_six_db(spark):
    close_neighbours = [entry(OWN, -96)] * 3
    samples_df = samples(
        sample(-90, *close_neighbours, entry(CHUN, -96), doc_id=1),
        sample(-90, *close_neighbours, entry(CHUN, -97), doc_id=2),
        sample(-90, *close_neighbours, entry(CHUN), doc_id=3),
        sample(None, *close_neighbours, entry(CHUN, -60), doc_id=4),
    )
    result = counters.serving_counters(samples_df)
    assert rows(result, "doc_id", "sc_overlapcoverage_counter") == [
        (1, 1),
        (2, _),
        (3, _),
        (4, _),
    ]


def test_empty_lists_and_null_entries(spark):
    samples_df = samples(sample(-90, doc_id=1), sample(None, None, doc_id=2))
    assert rows(counters.carrier_sets(samples_df), "doc_id", "arfcn_str") == [
        (1, "{}"),
        (2, '{"None":["NIL"]}'),
    ]
    assert rows(counters.get_best_level_per_operator(samples_df)) == [
        (1, -90, _, _, -90, _, _),
        (2, *[_] * 6),
    ]
    assert rows(
        counters.neighbour_counters(samples_df), "doc_id", "nc_rsrp_counter"
    ) == [(2, 1)]
    assert rows(
        detail.neighbour_detail(samples_df), "sample_id", "entry_no", "ltencpci"
    ) == [(2, 0, _)]


def test_carriers_sort_lexicographically_and_follow_custom_plan(spark):
    samples_df = samples(sample(-90, entry(400), entry(1650), entry(275), entry(400)))
    assert rows(counters.carrier_sets(samples_df), "arfcn_str") == [
        ('{"1":["1650","400"],"None":["275"]}',)
    ]
    rules = Rules(CarrierPlan(cmcc=(275,), chun=(), chte=(400,)))
    assert rows(counters.comparison_counters(samples_df, rules), "arfcn_str") == [
        ('{"0":["275"],"2":["400"],"None":["1650"]}',)
    ]


def test_sample_counts_once_per_carrier_including_null_carrier(spark):
    neighbours = [
        entry(_, -100),
        entry(CHTE, -115),
        entry(_, -95),
        entry(CHTE),
        entry(CHTE, -112),
    ]
    result = counters.carrier_counters(samples(sample(-90, *neighbours, entry(OWN))))
    assert rows(result, "freq", *CARRIER_MEASURES) == [
        (_, 1, -95, _, _),
        (CHTE, 1, -112, 1, _),
    ]


def test_detail_ignores_negative_gsm_levels_and_allowlist_duplicates_and_nulls(spark):
    samples_df = samples(
        sample(-90, entry(gsmncellcarrierrssi=-1)),
        sample(-90, entry(gsmncellcarrierrssi=0), entry()),
        sample(-90, enbid=5),
    )
    allowed_df = detail.filter_by_allowlist(
        samples_df, frame("enb_sp", [(STATION,), (STATION,), (_,)])
    )
    assert rows(detail.serving_detail(allowed_df), "sample_id", "maxgsmrssi") == [
        (1, _),
        (2, 0),
    ]


def test_top_neighbours_break_ties_with_nulls_last(spark):
    neighbours = [
        entry(_, -90),
        entry(OWN, -90, pci=_),
        entry(OWN, -90, 7),
        *[entry(OWN, -90, 9)] * 2,
    ]
    daily_df = rollups.daily_neighbour_totals(samples(sample(-90, *neighbours)))
    top_df = rollups.top_neighbours(daily_df, places=3)
    assert rows(top_df, "place", *NEIGHBOUR_ID) == [
        (1, OWN, 9),
        (2, OWN, 7),
        (3, OWN, _),
    ]
