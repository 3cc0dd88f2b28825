"""Explicit schemas for the input and warehouse tables. Schema inference is never used."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

Layout = dict[str, str]
"""A schema, as an ordered mapping of column names to SQL types."""

TIMESTAMP_TYPE = "timestamp_ntz"


def columns_of_type(sql_type: str, names: Iterable[str]) -> Layout:
    return dict.fromkeys(names, sql_type)


def to_ddl(schema: Layout) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Layout) -> DataFrame:
    """Select exactly the columns of ``schema``, in order, and cast them to its types."""
    return df.selectExpr(
        *(f"CAST({name} AS {sql_type}) AS {name}" for name, sql_type in schema.items())
    )


def create_empty_df(spark: SparkSession, schema: Layout) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in schema.items()
    )
    return spark.sql(f"SELECT {null_exprs} WHERE false")


# Measurement names as they appear in reports. Column names are their lowercase equivalents.
SERVING_FIELDS = (
    "LteScRSRP",
    "LteScRSRQ",
    "LteScTadv",
    "LteScAOA",
    "LteScPHR",
    "LteScSinrUL",
    "LteScRI1",
    "LteScRI2",
    "LteScRI4",
    "LteScRI8",
    "LteScPlrULQci1",
    "LteScPlrDLQci1",
)
NEIGHBOUR_FIELDS = (
    "LteNcRSRP",
    "LteNcRSRQ",
    "LteNcEarfcn",
    "LteNcPci",
    "GsmNcellBcch",
    "GsmNcellNcc",
    "GsmNcellBcc",
    "GsmNcellCarrierRSSI",
    "TdsNcellUarfcn",
    "TdsCellParameterId",
    "TdsPccpchRSCP",
)
SERVING_COLUMNS = tuple(field.lower() for field in SERVING_FIELDS)
NEIGHBOUR_COLUMNS = tuple(field.lower() for field in NEIGHBOUR_FIELDS)
NEIGHBOUR_DETAIL_COLUMNS = (
    "ltencearfcn",
    "ltencpci",
    "ltencrsrp",
    "gsmncellbcch",
    "gsmncellncc",
    "gsmncellbcc",
    "gsmncellcarrierrssi",
)

# Measure columns of the five counter tables, in the order that downstream CSV loaders expect.
SERVING_MEASURES = (
    "sc_rsrp_valid_counter",
    "sc_rsrp_counter",
    "sc_rsrp_numerator",
    "sc_overlapcoverage_counter",
    "sc_rsrp_invalid_counter",
)
NEIGHBOUR_MEASURES = (
    "nc_rsrp_numerator",
    "nc_rsrp_counter",
    "nc_rsrpdiff_numerator",
    "nc_rsrp_diff3_counter",
    "nc_rsrp_diff6_counter",
    "nc_rsrp_diff12_counter",
    "nc_rsrp_diff6_valid_counter",
    "nc_rsrp_diff10_counter",
)
# The "avg" columns hold sums of dBm values; divide by the matching count to get the mean.
OPERATOR_MEASURES = (
    "rsrp_avg_cmcc",
    "rsrp_count_cmcc",
    "rsrp_avg_chun_nume",
    "rsrp_avg_chte_nume",
    "rsrp_count_chun",
    "rsrp_count_chte",
    "rsrp_weak_cmcc",
    "rsrp_weak_chun_110",
    "rsrp_weak_chte_110",
    "rsrp_weak_chun_113",
    "rsrp_weak_chte_113",
    "rsrp_avg_inter_cmcc_nume",
    "rsrp_count_inter_cmcc",
    "rsrp_weak_inter_cmcc",
)
NEIGHBOUR_OPERATOR_MEASURES = (
    "nc_rsrp_count",
    "nc_rsrp_accumulate",
    "nc_weakcount_110",
    "nc_weakcount_113",
)
CARRIER_MEASURES = (
    "freq_rsrp_count",
    "freq_rsrp_accumulate",
    "freq_weakcount_110",
    "freq_weakcount_113",
)

CELL_PERIOD = {"starttime": TIMESTAMP_TYPE, "enbid": "bigint", "eci": "bigint"}
NEIGHBOUR_ID = {"ltencearfcn": "int", "ltencpci": "int"}
COUNTY_DAY = {"starttime": TIMESTAMP_TYPE, "city": "string", "country": "string"}
# Despite its name, dw_end_date is the date on which the reporting period starts.
_SAMPLE_KEY_LAYOUT = {
    "dw_end_date": "date",
    "ts": TIMESTAMP_TYPE,
    "ue_id": "bigint",
    "enbid": "bigint",
    "eci": "bigint",
}

COUNTER_LAYOUTS: dict[str, Layout] = {
    "sccounter": {
        "dw_end_date": "date",
        **CELL_PERIOD,
        **columns_of_type("bigint", SERVING_MEASURES),
    },
    "nccounter": {
        "dw_end_date": "date",
        **CELL_PERIOD,
        **NEIGHBOUR_ID,
        **columns_of_type("bigint", NEIGHBOUR_MEASURES),
    },
    "cmpcounter": {
        **CELL_PERIOD,
        **columns_of_type("bigint", OPERATOR_MEASURES),
        "arfcn_str": "string",
        "rsrp_maxavg_cmcc": "bigint",
    },
    "nccmpcounter": {
        **CELL_PERIOD,
        **NEIGHBOUR_ID,
        **columns_of_type("bigint", NEIGHBOUR_OPERATOR_MEASURES),
        "nc_operator": "int",
    },
    "freqcounter": {
        **CELL_PERIOD,
        "freq": "int",
        **columns_of_type("bigint", CARRIER_MEASURES),
        "nc_operator": "int",
    },
}
DETAIL_LAYOUTS: dict[str, Layout] = {
    "scinfo": {
        **_SAMPLE_KEY_LAYOUT,
        "maxgsmrssi": "int",
        **columns_of_type("int", SERVING_COLUMNS),
    },
    "ncinfo": {
        **_SAMPLE_KEY_LAYOUT,
        **columns_of_type("int", NEIGHBOUR_DETAIL_COLUMNS),
    },
}
CSV_LAYOUTS = COUNTER_LAYOUTS | DETAIL_LAYOUTS

CELL_REPORT: Layout = {
    **CELL_PERIOD,
    "rsrp_count_cmcc": "bigint",
    "efct_cell_cmcc": "int",
    "rsrp_avg": "double",
    "rsrp_coverage_rate_cmcc": "double",
    "rsrp_weak_cmcc": "bigint",
    "weak_cell_cmcc": "boolean",
    "rsrp_avg_chun": "double",
    "rsrp_avg_chte": "double",
    "rsrp_avg_inter_cmcc": "double",
    "efct_cell_chte": "boolean",
    "efct_cell_chun": "boolean",
    "rsrp_count_chun": "bigint",
    "rsrp_count_chte": "bigint",
    "rsrp_weak_chun_110": "bigint",
    "rsrp_weak_chte_110": "bigint",
    "rsrp_weak_chun_113": "bigint",
    "rsrp_weak_chte_113": "bigint",
    "rsrp_coverage_rate_inter_cmcc": "double",
    "rsrp_coverage_rate_chun_110": "double",
    "rsrp_coverage_rate_chte_110": "double",
    "rsrp_coverage_rate_chun_113": "double",
    "rsrp_coverage_rate_chte_113": "double",
    "opponent_level_110": "int",
    "opponent_level_113": "int",
    "opponent_level_113_chun": "int",
    "opponent_level_113_chte": "int",
    "opponent_coverage_rate_min": "double",
    "cell_coverage_id": "int",
}
COUNTY_COVERAGE: Layout = {
    **COUNTY_DAY,
    "sum_rsrp_count_cmcc": "bigint",
    "sum_rsrp_weak_cmcc": "bigint",
    "sum_mro_cell_cmcc": "bigint",
    "sum_efct_cell_cmcc": "bigint",
    "sta_rsrp_coverage_rate_cmcc": "double",
    "sum_weak_cell": "bigint",
}
COUNTY_RIVALS: Layout = {
    **COUNTY_DAY,
    "sum_base_cell_cmcc": "bigint",
    "sum_mro_cell_cmcc": "bigint",
    "cell_base_num_proportion": "double",
    "sta_rsrp_coverage_rate_cmcc": "double",
    "sta_rsrp_coverage_rate_chun_110": "double",
    "sta_rsrp_coverage_rate_chte_110": "double",
    "sta_rsrp_coverage_rate_chun_113": "double",
    "sta_rsrp_coverage_rate_chte_113": "double",
    "dif_sta_rsrp_coverage_rate_cmcc_chun_110": "double",
    "dif_sta_rsrp_coverage_rate_cmcc_chte_110": "double",
    "opponent_coverage_110_min": "double",
    "dif_sta_rsrp_coverage_rate_cmcc_chun_113": "double",
    "dif_sta_rsrp_coverage_rate_cmcc_chte_113": "double",
    "opponent_coverage_113_min": "double",
    "opponent_level_113_cell_proportion": "double",
    "opponent_level_113_chun_cell_proportion": "double",
    "opponent_level_113_chte_cell_proportion": "double",
    "opponent_level_113_cell_proportion_min": "double",
    "opponent_level_113_cell_num": "bigint",
    "opponent_level_113_chun_cell_num": "bigint",
    "opponent_level_113_chte_cell_num": "bigint",
    "sum_rsrp_count_cmcc": "bigint",
    "sum_rsrp_count_chun": "bigint",
    "sum_rsrp_count_chte": "bigint",
}

LEDGER: Layout = {
    "nid": "bigint",
    "filename": "string",
    **columns_of_type(TIMESTAMP_TYPE, ("filetime", "tasksend", "taskbegin", "taskend")),
    "status": "string",
}

INPUT_LAYOUTS: dict[str, Layout] = {
    "ue_samples": {
        "sample_id": "bigint",
        "doc_id": "bigint",
        "starttime": TIMESTAMP_TYPE,
        "arrived_at": TIMESTAMP_TYPE,
        "enbid": "bigint",
        "eci": "bigint",
        "ue_id": "bigint",
        "ts": TIMESTAMP_TYPE,
        **columns_of_type("int", SERVING_COLUMNS),
        "neighbours": f"array<struct<{to_ddl(columns_of_type('int', NEIGHBOUR_COLUMNS))}>>",
    },
    "xml_reports": {"report_id": "bigint", "file_name": "string", "xml_text": "string"},
    "landed_archives": {
        "file_path": "string",
        "nid": "bigint",
        "landed_at": TIMESTAMP_TYPE,
        "content": "binary",
    },
    "cmpcounter": {**COUNTER_LAYOUTS["cmpcounter"], "loaded_at": TIMESTAMP_TYPE},
    "counter_files": {"file_path": "string", "csv_text": "string"},
    "source_registry": {"line_no": "bigint", "raw_line": "binary"},
    "remote_listing": {
        **columns_of_type("string", ("source_id", "folder", "file_name", "kind")),
        "size_bytes": "bigint",
        "owner_name": "string",
        "modified_at": TIMESTAMP_TYPE,
    },
    "filelist": LEDGER,
    "task_events": {
        "filename": "string",
        "nid": "bigint",
        "stage": "string",
        "stamped_at": TIMESTAMP_TYPE,
    },
    "eutrancell_res": {
        "eci": "bigint",
        **columns_of_type("string", ("city", "country", "cover_type")),
        "atu_database": "boolean",
        "enbid": "bigint",
        "earfcn": "int",
        "pci": "int",
    },
    "enb_sites": {
        "enbid": "bigint",
        "city": "string",
        **columns_of_type("double", ("x", "y", "z", "origin_x", "origin_y")),
        "sectors": "array<struct<ci int, offset_deg double>>",
    },
    "enb_sp": {"enbid": "bigint"},
    "rival_samples": {
        **columns_of_type("bigint", ("sample_id", "enbid", "eci")),
        **columns_of_type("int", ("ltescrsrp", "ltesctadv", "ltescaoa")),
        "neighbours": f"array<struct<{to_ddl(columns_of_type('int', ('ltencrsrp', *NEIGHBOUR_ID)))}>>",
    },
    "rival_survey": {
        "survey_id": "bigint",
        **columns_of_type("int", ("earfcn", "pci")),
        **columns_of_type("double", ("x", "y")),
    },
}
