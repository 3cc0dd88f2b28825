"""DuckDB reference queries for the coverage analyses, written for clarity, not scale."""

from radiocov.queries.counters_sql import (
    BEST_PER_OPERATOR,
    ENTRIES,
    OPERATOR_COUNTERS,
    STRONGEST_PER_CARRIER,
)
from radiocov.queries.reports_sql import RIVAL_LEVELS

CELL_COUNTIES = """
SELECT DISTINCT eci, city, country FROM eutrancell_res
WHERE city IS NOT NULL AND country IS NOT NULL"""

OWN_COVERAGE = """
sum(coalesce(rsrp_count_cmcc, 0))::BIGINT AS samples,
sum(coalesce(rsrp_weak_cmcc, 0))::BIGINT AS weak_samples,
1 - weak_samples / nullif(samples, 0) AS coverage_rate"""

CELL_DAYS = f"""
SELECT starttime::DATE AS report_day, eci, {OWN_COVERAGE} FROM cmpcounter GROUP BY 1, 2"""

WORST_CELLS = f"""
WITH cells AS (
    SELECT *, weak_samples / sum(weak_samples) OVER (PARTITION BY report_day, city, country)
              AS county_share
    FROM ({CELL_DAYS}) JOIN ({CELL_COUNTIES}) USING (eci))
SELECT report_day, city, country,
       row_number() OVER (PARTITION BY report_day, city, country
                          ORDER BY weak_samples DESC, eci)::INT AS place,
       eci, samples, weak_samples, coverage_rate, county_share
FROM cells WHERE samples > 300 AND coverage_rate < 0.8
QUALIFY place <= 5"""

PERSISTENT_WEAK_CELLS = f"""
WITH weak AS (SELECT * FROM ({CELL_DAYS}) WHERE samples > 0 AND coverage_rate < 0.8),
starts AS (
    SELECT eci, report_day AS first_day FROM weak
    WHERE (eci, report_day - 1) NOT IN (SELECT eci, report_day FROM weak))
SELECT weak.eci, first_day, max(report_day) AS last_day, count(*) AS run_days,
       sum(samples)::BIGINT AS samples, sum(weak_samples)::BIGINT AS weak_samples,
       min(coverage_rate) AS lowest_rate
FROM weak ASOF JOIN starts ON weak.eci = starts.eci AND report_day >= first_day
GROUP BY 1, 2 HAVING run_days >= 3"""

COVERAGE_DROPS = f"""
WITH days AS ({CELL_DAYS})
SELECT * FROM (
    SELECT today.report_day, today.eci, today.samples, today.coverage_rate,
           sum(earlier.samples)::BIGINT AS baseline_samples,
           1 - sum(earlier.weak_samples) / sum(earlier.samples) AS baseline_rate
    FROM days AS today JOIN days AS earlier
      ON today.eci = earlier.eci AND today.report_day - earlier.report_day BETWEEN 1 AND 7
    GROUP BY ALL)
WHERE samples > 300 AND baseline_samples > 300 AND baseline_rate - coverage_rate > 0.05"""

SECTOR_LAYER_GAPS = f"""
SELECT report_day, enbid, (eci % 256 % 3)::INT AS cell_coverage_id, count(*) AS cells,
       first(eci ORDER BY coverage_rate DESC, eci) AS best_eci, max(coverage_rate) AS best_rate,
       last(eci ORDER BY coverage_rate DESC, eci) AS worst_eci, min(coverage_rate) AS worst_rate
FROM (SELECT starttime::DATE AS report_day, enbid, eci, {OWN_COVERAGE}
      FROM cmpcounter GROUP BY 1, 2, 3)
WHERE samples > 300 GROUP BY 1, 2, 3 HAVING cells >= 2"""

INVENTORY_RECONCILIATION = """
WITH facts AS (
    SELECT eci, true AS listed, city || '/' || country AS county FROM eutrancell_res
    UNION ALL BY NAME
    SELECT eci, enbid, starttime::DATE AS report_day FROM cmpcounter)
SELECT eci, count(listed) AS inventory_rows, count(DISTINCT county) AS counties,
       count(DISTINCT enbid) AS stations, count(DISTINCT report_day) AS days_reported,
       max(report_day) AS last_day,
       CASE WHEN inventory_rows = 0 THEN 'unlisted'
            WHEN last_day IS NULL THEN 'never_reported'
            WHEN inventory_rows > 1 THEN 'repeated'
            WHEN counties = 0 THEN 'no_county'
            WHEN last_day < (SELECT max(starttime)::DATE FROM cmpcounter) THEN 'silent'
            ELSE 'ok' END AS status
FROM facts WHERE eci IS NOT NULL GROUP BY eci"""

MONTHLY_COVERAGE_HIERARCHY = f"""
WITH places AS (SELECT DISTINCT ON (eci) * FROM ({CELL_COUNTIES}) ORDER BY eci, city, country),
areas AS (
    SELECT date_trunc('month', starttime)::DATE AS month_start,
           ['county', 'city', '', 'network'][grouping(city, country) + 1] AS scope, city, country,
           count(DISTINCT eci) AS cells, coalesce(sum(rsrp_count_cmcc), 0)::BIGINT AS own_samples,
           1 - coalesce(sum(rsrp_weak_cmcc), 0) / nullif(sum(rsrp_count_cmcc), 0) AS rate_cmcc,
           1 - coalesce(sum(rsrp_weak_chun_110), 0) / nullif(sum(rsrp_count_chun), 0) AS rate_chun,
           1 - coalesce(sum(rsrp_weak_chte_110), 0) / nullif(sum(rsrp_count_chte), 0) AS rate_chte
    FROM cmpcounter JOIN places USING (eci) GROUP BY month_start, ROLLUP (city, country))
SELECT areas.*, previous.rate_cmcc AS previous_rate_cmcc
FROM areas LEFT JOIN areas AS previous
  ON previous.month_start + INTERVAL 1 MONTH = areas.month_start
 AND previous.city IS NOT DISTINCT FROM areas.city
 AND previous.country IS NOT DISTINCT FROM areas.country"""

CARRIER_FOOTPRINT = r"""
WITH parts AS (
    SELECT eci, starttime::DATE AS report_day,
           unnest(regexp_extract_all(arfcn_str, '''\w+'': \{[^}]*\}')) AS part
    FROM cmpcounter),
heard AS (
    SELECT eci, report_day, split_part(part, '''', 2) AS operator_label,
           unnest(regexp_extract_all(split_part(part, ':', 2), '''(\d+)''', 1))::INT AS freq
    FROM parts)
SELECT city, operator_label, freq, count(DISTINCT eci) AS cells,
       count(DISTINCT (eci, report_day)) AS cell_days,
       min(report_day) AS first_day, max(report_day) AS last_day
FROM heard JOIN eutrancell_res USING (eci) WHERE city IS NOT NULL GROUP BY ALL"""

COUNTY_OVERLAP = f"""
WITH cells AS (
    SELECT starttime::DATE AS report_day, eci, count(*) AS served,
           count_if(len([1 FOR e IN neighbours IF e.ltencrsrp >= ltescrsrp - 6]) >= 4) AS hit
    FROM ue_samples WHERE ltescrsrp IS NOT NULL GROUP BY ALL)
SELECT report_day, city, country, count(*) AS cells, sum(served)::BIGINT AS samples,
       sum(hit)::BIGINT AS overlapped, overlapped / samples AS overlap_rate,
       first(eci ORDER BY hit DESC, eci) FILTER (hit > 0) AS worst_eci
FROM cells JOIN ({CELL_COUNTIES}) USING (eci) GROUP BY 1, 2, 3"""

COUNTY_CARRIER_COVERAGE = f"""
WITH served AS (
    SELECT city, country, count(ltescrsrp) AS total
    FROM ue_samples JOIN ({CELL_COUNTIES}) USING (eci) GROUP BY ALL)
SELECT city, country, freq, nc_operator, count(*) AS samples, count(DISTINCT eci) AS cells,
       avg(x) AS mean_dbm, avg((x >= -110)::INT) AS rate_110, avg((x >= -113)::INT) AS rate_113,
       count(*) / any_value(total) AS reach
FROM ({STRONGEST_PER_CARRIER}) JOIN ({CELL_COUNTIES}) USING (eci) JOIN served USING (city, country)
WHERE freq IS NOT NULL GROUP BY ALL"""

# Exact distinct counts for checking the estimates from the distinct_handsets query.
EXACT_HANDSETS = f"""
SELECT city, country, starttime::DATE AS report_day, count(*) AS samples,
       count(DISTINCT ue_id) AS handsets,
       count(DISTINCT ue_id) FILTER (ltescrsrp - 141 < -110) AS weak_handsets
FROM ue_samples JOIN ({CELL_COUNTIES}) USING (eci) WHERE ue_id IS NOT NULL
GROUP BY city, country, ROLLUP (report_day)"""

CORRECTED_CELL_COVERAGE = f"""
WITH cmpcounter AS ({OPERATOR_COUNTERS}),
rates AS (
    SELECT starttime::DATE AS report_day, enbid, eci,
           1 - sum((ltescrsrp - 141 < -110)::INT) / count(ltescrsrp) AS rate_cmcc,
           1 - sum((chun_present < -113)::INT) / count(chun_present) AS rate_chun_113,
           1 - sum((chte_present < -113)::INT) / count(chte_present) AS rate_chte_113
    FROM ue_samples JOIN ({BEST_PER_OPERATOR}) USING (sample_id) GROUP BY ALL),
legacy AS (
    SELECT starttime::DATE AS report_day, enbid, eci, opponent_level_113 AS legacy_grade
    FROM ({RIVAL_LEVELS}))
SELECT rates.*,
       CASE WHEN rate_cmcc < 0.8 AND (rate_chun_113 > 0.8 OR rate_chte_113 > 0.8) THEN 1
            WHEN rate_cmcc > 0.8
             AND (rate_chun_113 - rate_cmcc > 0.05 OR rate_chte_113 - rate_cmcc > 0.05) THEN 2
            ELSE 0 END AS grade,
       legacy_grade, grade != legacy_grade AS changed
FROM rates JOIN legacy USING (report_day, enbid, eci)"""

LEVEL_PERCENTILES = """
SELECT report_day, eci, len(levels) AS samples, levels[(samples * 5 + 99) // 100] AS p05,
       levels[(samples * 50 + 99) // 100] AS p50, levels[(samples * 95 + 99) // 100] AS p95
FROM (SELECT starttime::DATE AS report_day, eci, list_sort(list(ltescrsrp - 141)) AS levels
      FROM ue_samples WHERE ltescrsrp IS NOT NULL GROUP BY ALL)"""

PATH_LOSS_FIT = """
WITH points AS (
    SELECT eci, ltescrsrp - 141 AS y, log10(78.07095260416666::DOUBLE * ltesctadv) AS x
    FROM ue_samples WHERE ltescrsrp IS NOT NULL AND ltesctadv >= 1),
lines AS (
    SELECT eci, count(*) AS samples, regr_intercept(y, x) AS intercept_dbm,
           regr_slope(y, x) AS slope_db
    FROM points GROUP BY eci HAVING samples >= 30 AND count(DISTINCT x) >= 2)
SELECT lines.*, sqrt(avg(pow(y - intercept_dbm - slope_db * x, 2))) AS rmse_db
FROM lines JOIN points USING (eci) GROUP BY ALL"""

WEAK_SPOT_GSM_COVER = f"""
WITH best AS (
    SELECT DISTINCT ON (sample_id) sample_id, eci, gsmncellcarrierrssi AS rssi, gsmncellbcch AS bcch
    FROM ({ENTRIES}) WHERE s < -110 AND gsmncellcarrierrssi >= 0
    ORDER BY sample_id, rssi DESC, entry_no),
main AS (
    SELECT DISTINCT ON (eci) eci, bcch AS main_bcch FROM best WHERE bcch IS NOT NULL
    GROUP BY eci, bcch ORDER BY eci, count(*) DESC, bcch)
SELECT eci, count(*) AS weak_samples, count(rssi) AS with_gsm, avg(rssi) AS mean_gsm_rssi, main_bcch
FROM ue_samples LEFT JOIN best USING (sample_id, eci) LEFT JOIN main USING (eci)
WHERE ltescrsrp - 141 < -110 GROUP BY ALL"""
