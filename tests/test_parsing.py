"""Tests for parsing unusual or malformed archives and XML. All corrupt inputs are synthetic."""

import hashlib
import tracemalloc
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from radiocov.analysis.uplink import uplink_interference
from radiocov.operators.samples import assemble_samples, extract_extra_serving_fields
from radiocov.queries.parsing import merge_secondary
from radiocov.sources import archives as unpacking
from radiocov.sources import containers, xml_scanner
from radiocov.sources.xml_reports import (
    apply_retention,
    profile_fields,
    parse_members,
    parse_reports,
    summarize_report_structure,
)
from tests.builders import (
    CELL,
    NOW,
    archive,
    archives,
    bundle,
    frame,
    gzip_text,
    report,
    make_report_name,
    section,
    make_simple_report,
    single,
    make_xml_object,
    zip_members,
)
from tests.compare import rows


def parse_xml_texts(*texts: str, name: str = make_report_name()):
    return parse_reports(
        frame("xml_reports", [(n, name, text) for n, text in enumerate(texts)])
    )


def test_assigns_expected_status_to_valid_and_malformed_reports(spark):
    valid_xml = make_simple_report()
    cases = [
        (valid_xml, "ok"),
        (report(), "ok"),
        ("\ufeff" + valid_xml + "<!-- sent twice? no -->\r\n", "ok"),
        (
            valid_xml.replace("<smr>", '<smr version="2">').replace(
                "</report>", "</report >"
            ),
            "ok",
        ),
        (report(section("LteScRIP", make_xml_object("1", cell="1:2:3"))), "ok"),
        (
            report(section("LteScRSRP", make_xml_object("1 2 3"), make_xml_object())),
            "ok",
        ),
        (valid_xml.replace("<eNB", "<!-- </report> --><report></report><eNB"), "ok"),
        ("", "bad_xml"),
        ("<r/>junk<", "bad_xml"),
        (valid_xml[:-12], "bad_xml"),
        (valid_xml + valid_xml, "bad_xml"),
        (valid_xml + "</report>", "bad_xml"),
        (valid_xml.replace("</report>", "</report >junk"), "bad_xml"),
        (valid_xml.replace("51 45", "51 & 45"), "bad_xml"),
        ("<report/>", "bad_header"),
        (make_simple_report(start="2024-02-30T10:00:00.000"), "bad_header"),
        (make_simple_report(start="0000-01-01T10:00:00.000"), "bad_header"),
        (make_simple_report(start="2024"), "bad_header"),
        (report(section("LteScRSRP", make_xml_object("1", cell="1:2"))), "bad_object"),
        (
            report(section("A B", make_xml_object("1"), '<object id="1"/>')),
            "bad_object",
        ),
        (report("<object/>", section("A", make_xml_object("1"))), "bad_object"),
        (report(make_xml_object("1"), section("A B", make_xml_object("1 2"))), "ok"),
        (report(section("A B", make_xml_object("1 2", "1 "))), "short_row"),
    ]
    result = parse_xml_texts(*(text for text, _ in cases))
    assert rows(result, "report_id", "status") == [
        (n, case[1]) for n, case in enumerate(cases)
    ]


def test_station_id_is_parsed_from_file_basename(spark):
    names = [
        f"a_b/{make_report_name(station=77)}",
        "a_b_c_d_E7_f",
        "a_b_c_d",
        "a_b_c_d_7.xml",
    ]
    reports_df = frame(
        "xml_reports", [(n, name, make_simple_report()) for n, name in enumerate(names)]
    )
    assert rows(parse_reports(reports_df), "report_id", "status", "enbid") == [
        (0, "ok", 77),
        *((n, "bad_name", None) for n in (1, 2, 3)),
    ]


def test_sections_are_delimited_by_headers_regardless_of_wrapper_elements(spark):
    text = report(
        section(
            "LteScRSRP",
            make_xml_object("40"),
            "<smr>MR.LteScPHR</smr>",
            make_xml_object("7"),
        ),
        f"<measurement>{make_xml_object('8')}</measurement>",
        section("LteScRIP"),
    )
    structure_df = summarize_report_structure(parse_xml_texts(text))
    count_columns = "sections", "primary_sections", "objects", "value_rows"
    assert rows(structure_df, *count_columns) == [(3, 1, 3, 3)]
    assert rows(
        assemble_samples(parse_xml_texts(text)), "ltescrsrp", "ltescphr", "updates"
    ) == [(40, 8, 2)]


@pytest.mark.parametrize("count", [1, 6000])
def test_elements_are_parsed_at_any_nesting_depth(spark, count):
    base_xml = report(
        section(
            "LteScRSRP", *(make_xml_object("40", ue=ue) for ue in range(1, count + 1))
        ),
        section(
            "LteScPHR", *(make_xml_object("7", ue=ue) for ue in range(1, count + 1))
        ),
    )
    variants = [
        base_xml.replace("eNB", "station"),
        base_xml.replace("measurement", "section"),
        base_xml.replace("</smr>", "</smr><list>").replace(
            "</measurement>", "</list></measurement>"
        ),
        base_xml.replace("<measurement>", "").replace("</measurement>", ""),
        base_xml.replace("<measurement>", "<a><b>", 1).replace(
            "</measurement>", "</b></a>", 1
        ),
        base_xml.replace("<fileHeader", "<head><fileHeader").replace(
            "/>", "></fileHeader></head>"
        ),
        base_xml.replace(
            "</eNB>", f"<!-- {section('LteScPHR', make_xml_object('9'))} --></eNB>"
        ),
    ]
    counts_df = (
        assemble_samples(parse_xml_texts(*variants))
        .groupBy("ltescrsrp", "ltescphr")
        .count()
    )
    assert rows(counts_df) == [(40, 7, len(variants) * count)]
    assert rows(summarize_report_structure(parse_xml_texts(*variants)), "objects") == [
        (2 * count,)
    ] * len(variants)


def test_secondary_objects_overwrite_in_document_order(spark):
    text = report(
        section("LteScPHR", make_xml_object("1")),
        section(
            "LteScTadv LteScRSRP LteScPHR LteScAOA LteScRSRP",
            make_xml_object(),
            make_xml_object("3 40 2 N/A 99", "9 9 9 9 9"),
            make_xml_object("8 8 8 8 8"),
            make_xml_object("4 41 5 6 99", second=2),
        ),
        section(
            "LteScPlrULQci1 LteScTadv",
            make_xml_object("1 1", "2 NIL"),
            make_xml_object("7 7", ue=9),
        ),
        section(
            "LteScPlrDLQci1 LteScPlrULQci1", make_xml_object("5 6"), make_xml_object()
        ),
    )
    columns = (
        "ltescrsrp ltesctadv ltescphr ltescaoa ltescplrulqci1 ltescplrdlqci1".split()
    )
    samples_df = assemble_samples(parse_xml_texts(text))
    assert rows(samples_df, "object_no", "eci", *columns, "updates", "repeats") == [
        (2, CELL, 40, None, 2, None, 6, 5, 2, 1),
        (4, CELL, 41, 4, 5, 6, None, None, 0, 0),
    ]


def test_field_profile_uses_first_position_of_duplicate_field_name(spark):
    text = report(section("A B A", make_xml_object("1 NIL 5", "2 x 5 6")), section("C"))
    columns = "section_no", "field_name", "field_no", "present", "missing", "value_sum"
    assert rows(profile_fields(parse_xml_texts(text)), *columns) == [
        (0, "A", 0, 2, 0, 3),
        (0, "B", 1, 0, 2, None),
        (1, "C", 0, 0, 0, None),
    ]


def test_assembles_all_samples_of_a_large_report(spark):
    count = 30_000
    text = report(
        section("LteScRSRP", *(make_xml_object("40", ue=ue) for ue in range(count))),
        section("LteScPHR", *(make_xml_object(str(ue), ue=ue) for ue in range(count))),
    )
    result = assemble_samples(parse_xml_texts(text))
    assert rows(
        result, "count(*)", "count_if(ltescphr = ue_id AND object_no = ue_id)"
    ) == [(count, count)]


def test_chunked_parsing_matches_unchunked_parsing(spark, monkeypatch):
    text = report(
        section(
            "LteScRIP",
            *(make_xml_object(str(i), cell=f"1:2:{i % 3}") for i in range(99)),
        ),
        section("LteScPHR", *(make_xml_object("1", ue=i) for i in range(99))),
        section(
            "LteScRSRP",
            make_xml_object(ue=0),
            make_xml_object("7", ue=5),
            make_xml_object("8", ue=5),
        ),
        section(
            "LteScRSRP",
            *(make_xml_object(str(i % 97), "1", ue=i % 400) for i in range(600)),
        ),
        section(
            "LteScPHR Other",
            *(make_xml_object(f"{i} 3", ue=i % 450) for i in range(500)),
        ),
    )

    def collect_results(archives_df) -> list:
        chunks_df = parse_members(unpacking.list_members(archives_df)).selectExpr(
            "*", "0 AS report_id"
        )
        transforms = (
            summarize_report_structure,
            profile_fields,
            assemble_samples,
            extract_extra_serving_fields,
        )
        return [
            chunks_df.count(),
            *(
                rows(transform(chunks_df))
                for transform in (*transforms, uplink_interference)
            ),
        ]

    unchunked = collect_results(archives(single(text)))
    monkeypatch.setattr(xml_scanner, "WHOLE_BYTES", 5000)
    monkeypatch.setattr(containers, "_CHUNK_BYTES", 777)
    chunked = collect_results(archives(single(text)))
    assert unchunked[0] == 1 and chunked[0] > 15 and chunked[1:] == unchunked[1:]

    corrupt_tail_df = archives(
        single(text.replace("<v>499 3</v>", "<v>499</v>")),
        archive(f"{make_report_name(station=2)}.gz", gzip_text(f"<<{text}")[:-3]),
    )
    status_df = parse_members(unpacking.list_members(corrupt_tail_df)).filter(
        "piece_no = 0"
    )
    assert rows(status_df, "coalesce(reason, status)") == [
        ("bad_archive",),
        ("short_row",),
    ]
    assert collect_results(corrupt_tail_df)[2:] == [[]] * 4


def test_scanner_peak_memory_does_not_grow_with_report_size(monkeypatch):
    def measure_peak_memory(num_batches: int) -> int:
        prefix, suffix = (
            part.encode() for part in report(section("LteScRSRP", "|")).split("|")
        )
        objects = "".join(
            make_xml_object("40", "41", ue=ue) for ue in range(200)
        ).encode()
        tracemalloc.start()
        chunks = xml_scanner.scan_report(
            lambda: [prefix, *[objects] * num_batches, suffix]
        )
        assert sum(len(chunk[-2]["objects"]) for chunk in chunks) == 200 * num_batches
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak_bytes

    monkeypatch.setattr(xml_scanner, "WHOLE_BYTES", 100_000)
    assert measure_peak_memory(200) < 1.2 * measure_peak_memory(10)


def test_merges_large_stored_report_whose_objects_share_one_key(spark, tmp_path):
    count = 30_000
    text = report(
        section("LteScRSRP", *(make_xml_object(str(i)) for i in range(count))),
        section("LteScPHR", *(make_xml_object(str(i)) for i in range(count))),
    )
    reports_df = frame(
        "xml_reports",
        [(1, make_report_name(), text), (2, make_report_name(), make_simple_report())],
    )
    reports_df.write.parquet(f"{tmp_path}/xml_reports.parquet")
    merged = rows(
        merge_secondary(spark, tmp_path),
        "report_id",
        "ltescrsrp",
        "ltescphr",
        "updates",
    )
    assert merged == [(1, 0, count - 1, count), (2, 21, None, 0), (2, 51, None, 0)]


def test_uplink_readings_require_numeric_id_and_integer_value(spark):
    def make_uplink_report(peak: int, start: str) -> str:
        objects = (
            make_xml_object("0 10", "0 NIL", "0 1.5", f"0 {peak}", cell="7:38400:2"),
            make_xml_object("0 5", cell="007:38400:7"),
            make_xml_object("0 NIL", cell="7:38400:3"),
            *(
                make_xml_object("0 1", cell=invalid_id)
                for invalid_id in ("7:1", "7:1:-2", "7:1:2:", "7:3000000000:2")
            ),
        )
        return report(
            section("Other LteScRIP", *objects), start=f"2024-01-30T{start}:00"
        )

    reports_df = parse_xml_texts(
        make_uplink_report(40, "11:00"),
        make_uplink_report(40, "10:30"),
        make_uplink_report(10, "09:00"),
    )
    columns = (
        "subframe",
        "readings",
        "mean_code",
        "max_code",
        "hour(peak_start)",
        "excess_code",
    )
    assert rows(uplink_interference(reports_df), *columns) == [
        (2, 6, 20.0, 40, 10, 15.0),
        (7, 3, 5.0, 5, 9, 0.0),
    ]


def test_unpacks_document_larger_than_one_gib(spark):
    one_mib = " " * (1 << 20)
    count = 1030
    digest = hashlib.sha256()
    for _ in range(count):
        digest.update(one_mib.encode())
    result = unpacking.unpack(
        archives(archive("a_b_NSN_1.gz", gzip_text(one_mib) * count))
    )
    chunks_df = result.selectExpr("n_bytes", "sha256", "length(document) AS size")
    totals_df = chunks_df.groupBy("n_bytes", "sha256").sum("size")
    assert rows(totals_df) == [(count << 20, digest.hexdigest(), count << 20)]


def test_extra_fields_are_kept_and_updated_by_name(spark):
    text = report(
        section("Early", make_xml_object("1")),
        section(
            "LteScRSRP A a B A LTESCPHR LteNcPci",
            make_xml_object("1 2 3 4 5 6 7", "0 " * 7),
        ),
        section("B C", make_xml_object("8 8", "NIL N/A")),
        section(
            "a",
            make_xml_object("9"),
            make_xml_object("10"),
            make_xml_object("11", ue=2),
        ),
    )
    extra_fields_df = extract_extra_serving_fields(parse_xml_texts(text))
    assert rows(extra_fields_df, "field_name", "raw_value", "code", "section_no") == [
        ("A", "2", 2, 1),
        ("B", None, None, 2),
        ("C", "N/A", None, 2),
        ("a", "10", 10, 3),
    ]


def test_reports_expire_93_days_after_midnight_of_start_date(spark):
    reports_df = parse_xml_texts(
        *(make_simple_report(start=f"2023-11-0{day}T23:45:00") for day in (2, 3))
    )
    assert rows(apply_retention(reports_df, NOW), "report_id", "status") == [
        (0, "expired"),
        (1, "ok"),
    ]
    assert (
        rows(apply_retention(reports_df, datetime(2024, 2, 4)), "status")
        == [("expired",)] * 2
    )


def test_corrupt_member_does_not_affect_other_members(spark):
    input_bundle = bundle(
        ("folder/", b""),
        ("folder/a.xml.GZ", gzip_text("first")),
        ("b.xml", "bare"),
        ("c.zip", zip_members(("inner", "second"), ("more", "ignored"))),
        ("c.zip", zip_members()),
        ("d.gz", b""),
        ("e.gz", gzip_text("cut off")[:-5]),
        ("f.gz", gzip_text("")),
    )
    result = unpacking.unpack(archives(input_bundle))
    assert rows(result, "member_no", "doc_name", "string(document)", "reason") == [
        (1, "a.xml.GZ", "first", None),
        (2, "b.xml", None, "skipped_member"),
        (3, "c.zip", "second", None),
        (4, "c.zip", None, "bad_member"),
        (5, "d.gz", None, "bad_member"),
        (6, "e.gz", None, "bad_member"),
        (7, "f.gz", "", None),
    ]


def test_single_report_archives_use_first_entry_name_or_archive_name(spark):
    archives_df = archives(
        archive(
            "a_b_ERICSSON_1.zip", zip_members(("x/inner.xml", "one"), ("y", "two"))
        ),
        archive("a_b_DATANG_2.GZ", gzip_text("three")),
        archive("a_b_NSN_3.gz", b""),
        archive("a_b_ERICSSON_4.zip", zip_members()),
        archive("a_b_ZTE_5.zip", zip_members()),
        archive("a_b_ZTE_6.zip", b"no archive"),
    )
    result = unpacking.unpack(archives_df)
    assert rows(result, "coalesce(reason, doc_name)", "string(document)") == [
        ("a_b_DATANG_2.GZ", "three"),
        *[("bad_archive", None)] * 4,
        ("inner.xml", "one"),
    ]


def test_large_bundle_is_distributed_across_partitions(spark):
    members = [(f"{i}.gz", gzip_text("x" * (1 << 20))) for i in range(300)]
    documents_df = unpacking.unpack(archives(bundle(*members)))
    sizes_df = documents_df.selectExpr(
        "spark_partition_id() AS task", "length(document) AS size"
    )
    [(num_tasks, total_bytes)] = rows(sizes_df, "count(DISTINCT task)", "sum(size)")
    assert num_tasks >= 8 and total_bytes == 300 << 20


VALID_ARCHIVE = zip_members(
    ("a.gz", gzip_text("one" * 30)), ("b.zip", zip_members(("b.xml", "two" * 30)))
)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(0, len(VALID_ARCHIVE) - 1), st.integers(0, 255), max_size=4
    )
)
def test_unpacking_never_raises_on_corrupted_bytes(mutations):
    corrupted = bytes(
        mutations.get(position, byte) for position, byte in enumerate(VALID_ARCHIVE)
    )
    for is_single, by_content in ((False, False), (True, False), (False, True)):
        members = list(
            unpacking._iter_members("a.zip", is_single, by_content, None, corrupted)
        )
        assert members
        for _, name, reason, *source in members:
            assert (reason is None) != (source[-1] is None)
            assert list(
                unpacking._read_member(
                    unpacking._iter_document_chunks, 3, name, by_content, *source
                )
            )
