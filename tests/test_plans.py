"""Tests for physical plan properties needed at scale: shuffles, pruning, pushdown and skew handling."""

import contextlib
import io
import re

import pytest
from pyspark.errors import AnalysisException

from radiocov.operators.counters import comparison_counters
from radiocov.partitioning import (
    salted_join,
    join_dimension,
    prepare_for_skew_join,
    estimate_task_count,
)
from radiocov.plans import discovery as dispatching
from radiocov.plans.reporting import filter_by_start_date
from radiocov.queries import (
    counters,
    counters_sql,
    coverage,
    discovery,
    interference,
    maps,
    maps_sql,
    parsing,
    reports,
)
from radiocov.sources.tables import read_table
from tests.builders import NOW
from tests.compare import assert_matches_sql, database, rows


def explain_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_plan_nodes(df, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", explain_plan(df), re.MULTILINE))


@pytest.fixture
def large_dimensions(configure):
    """Disable automatic broadcast joins to simulate large dimension tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.mark.parametrize(
    "query",
    [
        counters.serving_counters,
        counters.neighbour_counters,
        counters.operator_counters,
        counters.carrier_sets,
        counters.neighbour_operator_counters,
        counters.carrier_counters,
    ],
)
def test_counter_query_shuffles_once_and_prunes_unused_columns(spark, data_dir, query):
    result = query(spark, data_dir)
    assert count_plan_nodes(result, "Exchange") == 1
    assert not re.search(
        "Python|ltescphr|ltencrsrq|tdspccpchrscp", explain_plan(result)
    )


@pytest.mark.parametrize(
    "query",
    [
        counters.serving_detail,
        coverage.weak_spot_gsm_cover,
        maps.fingerprint_positioning,
        maps.grid_rival_gaps,
        maps.rival_site_location,
    ],
)
def test_unused_neighbour_fields_are_pruned(spark, data_dir, query):
    assert not re.search(
        "ReadSchema:.*tdspccpchrscp", explain_plan(query(spark, data_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        parsing.read_reports,
        parsing.retention_filter,
        parsing.decode_sections,
        parsing.merge_secondary,
        parsing.late_files,
        parsing.uplink_interference,
    ],
)
def test_xml_is_parsed_once(spark, data_dir, query):
    plan = explain_plan(query(spark, data_dir))
    assert len(re.findall(r"^Arguments: run\(.*\[.*sections#", plan, re.MULTILINE)) == 1


def test_comparison_counters_use_one_scan_and_one_shuffle(spark, data_dir):
    samples_df = read_table(spark, data_dir, "ue_samples")
    result = comparison_counters(samples_df)
    assert count_plan_nodes(result, "Scan") == count_plan_nodes(result, "Exchange") == 1
    assert not re.search("ltescphr|ltencrsrq", explain_plan(result))
    separate_dfs = counters.operator_counters(spark, data_dir), counters.carrier_sets(
        spark, data_dir
    )
    assert rows(result) == rows(
        separate_dfs[0].join(separate_dfs[1], result.columns[:4])
    )


def test_discovery_date_filters_are_pushed_down(
    spark, data_dir, warehouse, monkeypatch
):
    plans = [
        explain_plan(discovery.backfill_manifest(spark, data_dir, days=[NOW.date()]))
    ]

    def capture_plan(warehouse, files, as_of):
        plans.append(explain_plan(files))
        return files.selectExpr("*", "filetime AS tasksend")

    monkeypatch.setattr(dispatching, "dispatch", capture_plan)
    input_dfs = [
        read_table(spark, data_dir, name)
        for name in ("remote_listing", "source_registry")
    ]
    dispatching.discover(warehouse, *input_dfs, NOW)
    dispatching.catch_up(warehouse, *input_dfs, NOW, [NOW.date()])
    assert all(
        re.search(r"PushedFilters:.*StringContains\(folder,2024020", plan)
        for plan in plans
    )


def test_sample_assembly_adds_no_shuffle(spark, data_dir):
    parsed_df = parsing.read_reports(spark, data_dir)
    assembled_df = parsing.merge_secondary(spark, data_dir)
    assert count_plan_nodes(assembled_df, "Exchange") == count_plan_nodes(
        parsed_df, "Exchange"
    )


def test_start_date_filter_is_pushed_down(spark, data_dir):
    filtered_df = filter_by_start_date(
        read_table(spark, data_dir, "cmpcounter"), ["20240202"]
    )
    assert re.search(
        r"PushedFilters:.*LessThan\(starttime,2024-02-03", explain_plan(filtered_df)
    )


@pytest.mark.parametrize("query", [counters.top_neighbours, coverage.worst_cells])
def test_top_n_queries_use_partial_window_group_limit(spark, data_dir, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", explain_plan(query(spark, data_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        counters.serving_detail,
        coverage.distinct_handsets,
        coverage.inventory_reconciliation,
        discovery.file_manifest,
        discovery.ledger_backlog,
        interference.resolve_neighbours,
        maps.grid_coverage,
        maps.overshooting_cells,
        reports.samples_to_county_rivals,
    ],
)
def test_large_tables_avoid_broadcast_and_cartesian_joins(
    spark, data_dir, large_dimensions, query
):
    assert not re.search("Broadcast|Cartesian", explain_plan(query(spark, data_dir)))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (counters.serving_detail, counters_sql.SERVING_DETAIL),
        (maps.locate_samples, maps_sql.LOCATE_SAMPLES),
    ],
    ids=["serving_detail", "locate_samples"],
)
def test_salted_dimension_joins_match_reference_sql(
    spark, data_dir, large_dimensions, query, sql
):
    assert_matches_sql(query(spark, data_dir), database(data_dir), sql)


def test_salted_dimension_join_spreads_hot_key_across_partitions(
    spark, large_dimensions, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    facts_df = spark.range(40_000).selectExpr("id", "1L AS key")
    joined_df = join_dimension(
        facts_df, spark.range(3).toDF("key"), ["key"], spread_by=["id"]
    )
    partition_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    [(total_rows, max_partition_rows)] = rows(
        partition_counts_df, "sum(count)", "max(count)"
    )
    assert total_rows == 40_000 and max_partition_rows < total_rows / 3


def test_dimension_join_rejects_missing_salt_column_even_when_broadcasting(spark):
    with pytest.raises(AnalysisException):
        join_dimension(spark.range(3), spark.range(3), ["id"], spread_by=["absent"])


def test_salted_join_spreads_only_hot_keys(spark, large_dimensions, configure):
    configure("spark.sql.adaptive.enabled", "false")
    facts_df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id DIV 30) AS key"
    )
    joined_df = salted_join(
        facts_df, spark.range(900).toDF("key"), ["key"], "left", spread_by=["id"]
    )
    key_partitions_df = joined_df.selectExpr("key", "spark_partition_id() AS task")
    partitions_per_key_df = key_partitions_df.distinct().groupBy("key").count()
    assert joined_df.count() == 30_000
    assert rows(partitions_per_key_df.filter("count > 1"), "key", "count > 3") == [
        (0, True)
    ]


def test_join_to_aggregate_uses_adaptive_skew_join(spark, large_dimensions, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    facts_df = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "IF(id % 5 = 0, id, 1) AS key"
    )
    joined_df = facts_df.join(
        prepare_for_skew_join(facts_df.groupBy("key").count()), "key"
    )
    assert len(joined_df.toArrow()) == 200_000
    assert "skew=true" in explain_plan(joined_df)


def test_join_does_not_inflate_estimated_task_count(spark, data_dir):
    archives_df = read_table(spark, data_dir, "landed_archives")
    ledger_df = read_table(spark, data_dir, "filelist")
    total_input_tasks = estimate_task_count(archives_df, 1000) + estimate_task_count(
        ledger_df, 1000
    )
    assert (
        estimate_task_count(archives_df, 1000)
        <= estimate_task_count(archives_df.join(ledger_df, "nid"), 1000)
        <= total_input_tasks
    )
