"""DuckDB reference queries that compute the CSV jobs' expected results without writing files."""

from radiocov.queries.counters_sql import NEIGHBOUR_DETAIL, SERVING_DETAIL
from radiocov.schemas import OPERATOR_MEASURES


def _format_number_sql(column: str) -> str:
    return f"coalesce({column} || '{'.0' if 'avg' in column else ''}', 'NIL')"


WRITE_COUNTER_CSV = f"""
SELECT starttime::DATE AS report_day,
       concat_ws(',', strftime(starttime, '"%Y-%m-%d %H:%M:%S.%g"'), enbid, eci,
                 {", ".join(map(_format_number_sql, OPERATOR_MEASURES))},
                 '"' || replace(arfcn_str, '"', '""') || '"',
                 {_format_number_sql("rsrp_maxavg_cmcc")}) AS line,
       count(*) AS copies
FROM cmpcounter GROUP BY ALL"""

MERGE_COUNTER_CSV = r"""
SELECT regexp_replace(file_path, '/[^/]*(\.[^./]+\.csv)$', '\1') AS merged_name, line,
       count(*) AS copies
FROM (SELECT file_path, unnest(regexp_split_to_array(csv_text, '\r?\n')) AS line FROM counter_files)
WHERE line != '' AND regexp_matches(file_path, '\.[^./]+\.csv$') GROUP BY ALL"""


def build_line_statistics_sql(table_name: str, subquery: str) -> str:
    """Build SQL that counts the expected CSV lines and null fields per cell for ``subquery``."""
    return f"""
        SELECT '{table_name}' AS table_name, enbid, eci, count(*) AS line_count,
               sum(len(regexp_extract_all(to_json(line), ':null')))::BIGINT AS nil_fields
        FROM ({subquery}) AS line GROUP BY ALL"""


_ALLOWLISTED_NEIGHBOURS = (
    f"FROM ({NEIGHBOUR_DETAIL}) WHERE enbid IN (SELECT enbid FROM enb_sp)"
)

WRITE_DETAIL_CSV = f"""
{build_line_statistics_sql("scinfo", SERVING_DETAIL)}
UNION ALL {build_line_statistics_sql("ncinfo", _ALLOWLISTED_NEIGHBOURS)}"""
