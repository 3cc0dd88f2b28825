"""DuckDB reference queries for the counter and detail tables, written for clarity, not scale."""

from radiocov.config import CARRIER_PLAN

OPERATOR = f"""CASE WHEN ltencearfcn IN {CARRIER_PLAN.cmcc} THEN 0
                    WHEN ltencearfcn IN {CARRIER_PLAN.chun} THEN 1
                    WHEN ltencearfcn IN {CARRIER_PLAN.chte} THEN 2 END"""

# One row per neighbour entry, with the serving RSRP (s) and the neighbour RSRP (n) in dBm.
ENTRIES = f"""
SELECT *, ltescrsrp - 141 AS s, ltencrsrp - 141 AS n, {OPERATOR} AS nc_operator
FROM (SELECT * EXCLUDE (neighbours), unnest(neighbours, recursive := true),
             generate_subscripts(neighbours, 1)::INT - 1 AS entry_no
      FROM ue_samples)"""

SERVING_DETAIL = """
SELECT sample_id, starttime::DATE AS dw_end_date, ts, ue_id, enbid, eci,
       list_max([e.gsmncellcarrierrssi FOR e IN neighbours IF e.gsmncellcarrierrssi >= 0])
           AS maxgsmrssi,
       ltescrsrp, ltescrsrq, ltesctadv, ltescaoa, ltescphr, ltescsinrul,
       ltescri1, ltescri2, ltescri4, ltescri8, ltescplrulqci1, ltescplrdlqci1
FROM ue_samples WHERE enbid IN (SELECT enbid FROM enb_sp)"""

NEIGHBOUR_DETAIL = f"""
SELECT sample_id, entry_no, starttime::DATE AS dw_end_date, ts, ue_id, enbid, eci, ltencearfcn,
       ltencpci, ltencrsrp, gsmncellbcch, gsmncellncc, gsmncellbcc, gsmncellcarrierrssi
FROM ({ENTRIES})"""

SERVING_COUNTERS = """
SELECT doc_id, starttime, enbid, eci, starttime::DATE AS dw_end_date,
       (sum(1) FILTER (s >= -110))::BIGINT AS sc_rsrp_valid_counter,
       count(*) AS sc_rsrp_counter,
       sum(s)::BIGINT AS sc_rsrp_numerator,
       (sum(1) FILTER (close_entries >= 4))::BIGINT AS sc_overlapcoverage_counter,
       (sum(1) FILTER (s < -110))::BIGINT AS sc_rsrp_invalid_counter
FROM (SELECT *, ltescrsrp - 141 AS s,
             len([1 FOR e IN neighbours IF coalesce(ltescrsrp, 141) - e.ltencrsrp <= 6])
                 AS close_entries
      FROM ue_samples)
GROUP BY ALL"""

NEIGHBOUR_COUNTERS = f"""
SELECT doc_id, starttime, enbid, eci, ltencearfcn, ltencpci, starttime::DATE AS dw_end_date,
       sum(n)::BIGINT AS nc_rsrp_numerator,
       count(*) AS nc_rsrp_counter,
       sum(d)::BIGINT AS nc_rsrpdiff_numerator,
       (sum(1) FILTER (d <= 3))::BIGINT AS nc_rsrp_diff3_counter,
       (sum(1) FILTER (d <= 6))::BIGINT AS nc_rsrp_diff6_counter,
       (sum(1) FILTER (d <= 12))::BIGINT AS nc_rsrp_diff12_counter,
       (sum(1) FILTER (d <= 6 AND coalesce(s, 0) > -110))::BIGINT AS nc_rsrp_diff6_valid_counter,
       (sum(1) FILTER (d <= 10))::BIGINT AS nc_rsrp_diff10_counter
FROM (SELECT *, coalesce(s, 0) - n AS d FROM ({ENTRIES}))
GROUP BY ALL"""

BEST_PER_OPERATOR = f"""
WITH entries AS (
    SELECT *, coalesce(max(entry_no) FILTER (n IS NULL)
                       OVER (PARTITION BY sample_id, nc_operator), -1) AS last_missing
    FROM ({ENTRIES})),
best AS (
    SELECT sample_id,
           bool_or(nc_operator = 0 AND n IS NULL) AS own_missing,
           max(n) FILTER (nc_operator = 0) AS own,
           max(n) FILTER (nc_operator = 1 AND entry_no > last_missing) AS chun_best,
           max(n) FILTER (nc_operator = 2 AND entry_no > last_missing) AS chte_best,
           max(n) FILTER (nc_operator = 1) AS chun_present,
           max(n) FILTER (nc_operator = 2) AS chte_present
    FROM entries GROUP BY ALL)
SELECT sample_id,
       CASE WHEN ltescrsrp IS NOT NULL AND own_missing IS NOT TRUE
            THEN greatest(ltescrsrp - 141, own) END AS own_best,
       chun_best, chte_best, greatest(ltescrsrp - 141, own) AS own_present,
       chun_present, chte_present
FROM ue_samples LEFT JOIN best USING (sample_id)"""

OPERATOR_COUNTERS = f"""
SELECT doc_id, starttime, enbid, eci,
       sum(s)::BIGINT AS rsrp_avg_cmcc,
       nullif(count(s), 0) AS rsrp_count_cmcc,
       sum(u)::BIGINT AS rsrp_avg_chun_nume,
       sum(t)::BIGINT AS rsrp_avg_chte_nume,
       nullif(count(u), 0) AS rsrp_count_chun,
       nullif(count(t), 0) AS rsrp_count_chte,
       (sum(1) FILTER (s < -110))::BIGINT AS rsrp_weak_cmcc,
       (sum(1) FILTER (u < -110))::BIGINT AS rsrp_weak_chun_110,
       (sum(1) FILTER (t < -110))::BIGINT AS rsrp_weak_chte_110,
       (sum(1) FILTER (u < -113))::BIGINT AS rsrp_weak_chun_113,
       (sum(1) FILTER (t < -113))::BIGINT AS rsrp_weak_chte_113,
       (sum(m) FILTER (m > u AND m > t))::BIGINT AS rsrp_avg_inter_cmcc_nume,
       (sum(1) FILTER (m > u AND m > t))::BIGINT AS rsrp_count_inter_cmcc,
       (sum(1) FILTER (m > u AND m > t AND m < -110))::BIGINT AS rsrp_weak_inter_cmcc,
       sum(m)::BIGINT AS rsrp_maxavg_cmcc
FROM (SELECT *, ltescrsrp - 141 AS s, own_best AS m, chun_best AS u, chte_best AS t
      FROM ue_samples JOIN ({BEST_PER_OPERATOR}) USING (sample_id))
GROUP BY ALL"""

CARRIER_SETS = f"""
WITH heard AS (
    SELECT DISTINCT doc_id, starttime, enbid, eci, coalesce(nc_operator::TEXT, 'None') AS label,
           coalesce(ltencearfcn::TEXT, 'NIL') AS carrier
    FROM ({ENTRIES})),
lists AS (
    SELECT doc_id, starttime, enbid, eci, label,
           string_agg('"' || carrier || '"', ',' ORDER BY carrier) AS carriers
    FROM heard GROUP BY ALL)
SELECT doc_id, starttime, enbid, eci,
       concat('{{', string_agg('"' || label || '":[' || carriers || ']', ',' ORDER BY label), '}}')
           AS arfcn_str
FROM (SELECT DISTINCT doc_id, starttime, enbid, eci FROM ue_samples)
LEFT JOIN lists USING (doc_id, starttime, enbid, eci)
GROUP BY ALL"""

NEIGHBOUR_OPERATOR_COUNTERS = f"""
SELECT doc_id, starttime, enbid, eci, ltencearfcn, ltencpci,
       count(*) AS nc_rsrp_count,
       sum(n)::BIGINT AS nc_rsrp_accumulate,
       (sum(1) FILTER (n < -110))::BIGINT AS nc_weakcount_110,
       (sum(1) FILTER (n < -113))::BIGINT AS nc_weakcount_113,
       nc_operator
FROM ({ENTRIES}) WHERE s IS NOT NULL AND n IS NOT NULL
GROUP BY ALL"""

STRONGEST_PER_CARRIER = f"""
SELECT sample_id, doc_id, starttime, enbid, eci, ltencearfcn AS freq, nc_operator, max(n) AS x
FROM ({ENTRIES}) WHERE s IS NOT NULL AND n IS NOT NULL
GROUP BY ALL"""

CARRIER_COUNTERS = f"""
SELECT doc_id, starttime, enbid, eci, freq,
       count(*) AS freq_rsrp_count,
       sum(x)::BIGINT AS freq_rsrp_accumulate,
       (sum(1) FILTER (x < -110))::BIGINT AS freq_weakcount_110,
       (sum(1) FILTER (x < -113))::BIGINT AS freq_weakcount_113,
       nc_operator
FROM ({STRONGEST_PER_CARRIER}) GROUP BY ALL"""

NEIGHBOUR_ROLLUP = f"""
SELECT grain, date_trunc(grain, starttime)::TIMESTAMP AS starttime, enbid, eci,
       ltencearfcn, ltencpci, sum(COLUMNS('^nc_(rsrp|weak)'))::BIGINT, nc_operator
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM ({NEIGHBOUR_OPERATOR_COUNTERS}))
GROUP BY ALL"""

TOP_NEIGHBOURS = f"""
SELECT starttime, enbid, eci,
       row_number() OVER (PARTITION BY starttime, enbid, eci ORDER BY nc_rsrp_count DESC,
                          ltencearfcn NULLS LAST, ltencpci NULLS LAST)::INT AS place,
       * EXCLUDE (grain, starttime, enbid, eci)
FROM ({NEIGHBOUR_ROLLUP}) WHERE grain = 'day'
QUALIFY place <= 10"""
