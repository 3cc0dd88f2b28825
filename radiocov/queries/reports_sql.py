"""DuckDB reference SQL for the rollups and reports, written for clarity rather than scale."""

from radiocov.queries.counters_sql import OPERATOR_COUNTERS
from radiocov.schemas import CELL_REPORT as CELL_REPORT_LAYOUT
from radiocov.schemas import COUNTY_RIVALS

MEASURE_SUMS = "sum(COLUMNS('^rsrp_(avg|count|weak)_'))::BIGINT"


def _coverage_rate_sql(weak_suffix: str, operator: str, agg_func: str = "") -> str:
    return f"1 - {agg_func}(rsrp_weak_{weak_suffix}) / nullif({agg_func}(rsrp_count_{operator}), 0)"


def _rival_grade_sql(*rivals: str) -> str:
    own_rate = "rsrp_coverage_rate_cmcc"
    rival_rates = f"[{', '.join(f'rsrp_coverage_rate_{rival}' for rival in rivals)}]"
    return f"""(len([1 FOR r IN {rival_rates} IF {own_rate} < 0.8 AND r > 0.8]) > 0)::INT
         + 2 * (len([1 FOR r IN {rival_rates} IF {own_rate} > 0.8 AND r - {own_rate} > 0.05]) > 0)::INT"""


def _format_for_rivals(template: str, thresholds: tuple[int, ...] = (110, 113)) -> str:
    return ", ".join(
        template.format(r=rival, k=threshold)
        for threshold in thresholds
        for rival in ("chun", "chte")
    )


DAILY_OPERATOR_ROLLUP = f"""
SELECT starttime::DATE::TIMESTAMP AS starttime, enbid, eci, {MEASURE_SUMS},
       NULL::TEXT AS arfcn_str, NULL::BIGINT AS rsrp_maxavg_cmcc
FROM cmpcounter GROUP BY 1, 2, 3"""

MONTHLY_OPERATOR_ROLLUP = f"""
SELECT date_trunc('month', starttime)::TIMESTAMP AS starttime, enbid, eci, {MEASURE_SUMS},
       count(DISTINCT cmpcounter.starttime::DATE) AS days_reported
FROM cmpcounter GROUP BY 1, 2, 3"""

CELL_REPORT = f"""
WITH rated AS (
    SELECT *, {_coverage_rate_sql("cmcc", "cmcc")} AS rsrp_coverage_rate_cmcc,
           {_coverage_rate_sql("inter_cmcc", "inter_cmcc")} AS rsrp_coverage_rate_inter_cmcc,
           {_format_for_rivals(_coverage_rate_sql("{r}_{k}", "{r}") + " AS rsrp_coverage_rate_{r}_{k}")}
    FROM ({DAILY_OPERATOR_ROLLUP})),
graded AS (
    SELECT *, rsrp_avg_cmcc / nullif(rsrp_count_cmcc, 0) AS rsrp_avg,
           rsrp_avg_inter_cmcc_nume / nullif(rsrp_count_inter_cmcc, 0) AS rsrp_avg_inter_cmcc,
           {_format_for_rivals("rsrp_avg_{r}_nume / nullif(rsrp_count_{r}, 0) AS rsrp_avg_{r}", (0,))},
           {_format_for_rivals("coalesce(rsrp_count_{r}, 0) > 300 AS efct_cell_{r}", (0,))},
           (coalesce(rsrp_count_cmcc, 0) > 300)::INT AS efct_cell_cmcc,
           coalesce(rsrp_coverage_rate_cmcc, 1) < 0.8 AS weak_cell_cmcc,
           {_rival_grade_sql("chun_110", "chte_110")} AS opponent_level_110,
           {_rival_grade_sql("chun_113", "chte_113")} AS opponent_level_113,
           {_rival_grade_sql("chun_113")} AS opponent_level_113_chun,
           {_rival_grade_sql("chte_113")} AS opponent_level_113_chte,
           rsrp_coverage_rate_cmcc - if(rsrp_coverage_rate_chte_113 IS NULL, NULL,
               coalesce(rsrp_coverage_rate_chun_113, rsrp_coverage_rate_chte_113))
               AS opponent_coverage_rate_min,
           (eci % 256 % 3)::INT AS cell_coverage_id
    FROM rated)
SELECT {", ".join(CELL_REPORT_LAYOUT)} FROM graded"""

CELL_KPIS = (
    f"SELECT COLUMNS(lambda name: name NOT LIKE 'opponent%') FROM ({CELL_REPORT})"
)

RIVAL_LEVELS = (
    f"SELECT starttime, enbid, eci, COLUMNS('^opponent') FROM ({CELL_REPORT})"
)

COUNTY_CELL_COUNTS = """
SELECT city, country, count(*) AS sum_base_cell_cmcc FROM eutrancell_res GROUP BY ALL"""

COUNTY_COVERAGE = f"""
SELECT starttime, city, country,
       sum(COLUMNS('^rsrp_(count|weak)_cmcc'))::BIGINT AS 'sum_\\0',
       count(*) AS sum_mro_cell_cmcc,
       count(*) FILTER (rsrp_count_cmcc > 300) AS sum_efct_cell_cmcc,
       {_coverage_rate_sql("cmcc", "cmcc", "sum")} AS sta_rsrp_coverage_rate_cmcc,
       count(*) FILTER (weak_cell_cmcc AND cover_type = '室外') AS sum_weak_cell
FROM ({CELL_REPORT}) JOIN eutrancell_res USING (eci)
WHERE atu_database GROUP BY ALL"""

_RATE_DIFF_PREFIX = "dif_sta_rsrp_coverage_rate_cmcc"

COUNTY_RIVAL_REPORT = f"""
WITH pooled AS (
    SELECT starttime, city, country, count(*) AS sum_mro_cell_cmcc,
           sum(COLUMNS('^rsrp_count_(cmcc|chun|chte)'))::BIGINT AS 'sum_\\0',
           sum(sign(COLUMNS('^opponent_level_113.*')))::BIGINT AS '\\0_cell_num',
           avg(sign(COLUMNS('^opponent_level_113.*'))) AS '\\0_cell_proportion',
           {_coverage_rate_sql("cmcc", "cmcc", "sum")} AS own,
           {_format_for_rivals(_coverage_rate_sql("{r}_{k}", "{r}", "sum") + " AS sta_rsrp_coverage_rate_{r}_{k}")}
    FROM ({CELL_REPORT}) JOIN eutrancell_res USING (eci) GROUP BY ALL),
compared AS (
    SELECT *, own AS sta_rsrp_coverage_rate_cmcc,
           sum_mro_cell_cmcc / sum_base_cell_cmcc AS cell_base_num_proportion,
           {_format_for_rivals("own - sta_rsrp_coverage_rate_{r}_{k} AS " + _RATE_DIFF_PREFIX + "_{r}_{k}")},
           if({_RATE_DIFF_PREFIX}_chun_110 < {_RATE_DIFF_PREFIX}_chte_110, {_RATE_DIFF_PREFIX}_chun_110, {_RATE_DIFF_PREFIX}_chte_110)
               AS opponent_coverage_110_min,
           if({_RATE_DIFF_PREFIX}_chun_113 < {_RATE_DIFF_PREFIX}_chte_113, {_RATE_DIFF_PREFIX}_chun_113, {_RATE_DIFF_PREFIX}_chte_113)
               AS opponent_coverage_113_min,
           least({_format_for_rivals("opponent_level_{k}_{r}_cell_proportion", (113,))})
               AS opponent_level_113_cell_proportion_min
    FROM pooled JOIN ({COUNTY_CELL_COUNTS}) USING (city, country))
SELECT {", ".join(COUNTY_RIVALS)} FROM compared"""

SAMPLES_TO_COUNTY_RIVALS = f"""
WITH cmpcounter AS ({OPERATOR_COUNTERS}) SELECT * FROM ({COUNTY_RIVAL_REPORT})"""

DAILY_REPORTS = f"SELECT * FROM ({COUNTY_RIVAL_REPORT}) WHERE starttime = '2024-02-02'"

EXPORT_REPORTS = f"SELECT * FROM ({CELL_REPORT}) WHERE starttime = '2024-02-02'"

RERUN_REPORT_DAYS = f"""
WITH cmpcounter AS (
    SELECT * FROM main.cmpcounter
    WHERE loaded_at < '2024-02-01 06:00' OR starttime::DATE BETWEEN '2024-01-31' AND '2024-02-02')
SELECT table_name, starttime, count(*) AS row_count, sum(samples)::BIGINT AS own_samples
FROM (SELECT 'cmpcounter_d', starttime, rsrp_count_cmcc FROM ({DAILY_OPERATOR_ROLLUP})
      UNION ALL
      SELECT 'eutruncelltdd_upperall_d', starttime, rsrp_count_cmcc FROM ({CELL_REPORT})
      UNION ALL
      SELECT 'city_country_m', starttime, sum_rsrp_count_cmcc FROM ({COUNTY_COVERAGE})
      UNION ALL
      SELECT 'city_country_opponent_m', starttime, sum_rsrp_count_cmcc FROM ({COUNTY_RIVAL_REPORT})
) AS reports(table_name, starttime, samples)
GROUP BY ALL"""
