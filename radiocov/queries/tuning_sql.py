"""DuckDB reference SQL for the tuning queries, written for clarity rather than scale."""

from radiocov.queries.counters_sql import ENTRIES

CELL_CHANGES = """
WITH steps AS (
    SELECT sample_id, enbid, ue_id, ts, eci AS to_eci,
           if(ts - lag(ts) OVER w <= INTERVAL 30 SECONDS, lag(eci) OVER w, NULL) AS from_eci
    FROM (SELECT enbid, ue_id, ts, eci, min(sample_id) AS sample_id
          FROM ue_samples WHERE ue_id IS NOT NULL GROUP BY ALL)
    WINDOW w AS (PARTITION BY enbid, ue_id ORDER BY ts, sample_id))
SELECT enbid, from_eci, to_eci, count(*) AS changes,
       count(*) FILTER (came_from = to_eci) AS ping_pongs
FROM (SELECT *, lag(from_eci) OVER (PARTITION BY enbid, ue_id ORDER BY ts, sample_id) AS came_from
      FROM steps)
WHERE from_eci != to_eci GROUP BY ALL"""

MISSED_HANDOVERS = f"""
WITH best AS (
    SELECT DISTINCT ON (sample_id) sample_id, eci, ltencearfcn, ltencpci, n - s AS gain
    FROM ({ENTRIES}) WHERE s < -110 AND nc_operator = 0 AND n >= -110 AND n - s >= 3
    ORDER BY sample_id, n DESC, ltencearfcn DESC, ltencpci DESC NULLS LAST),
main AS (
    SELECT DISTINCT ON (eci) eci, ltencearfcn AS main_earfcn, ltencpci AS main_pci FROM best
    GROUP BY 1, 2, 3 ORDER BY eci, count(*) DESC, main_earfcn, main_pci NULLS FIRST)
SELECT eci, count(*) AS weak_samples, count(gain) AS avoidable_samples, avg(gain) AS mean_gain_db,
       main_earfcn, main_pci
FROM ue_samples LEFT JOIN best USING (sample_id, eci) LEFT JOIN main USING (eci)
WHERE ltescrsrp - 141 < -110 GROUP BY ALL"""

ANTENNA_BEARING_AUDIT = """
SELECT eci, samples, degrees(atan2(x, y)) AS deviation_deg, sqrt(x * x + y * y) / samples AS focus,
       CASE WHEN focus IS NULL THEN 'unknown' WHEN focus < 0.5 THEN 'diffuse'
            WHEN abs(deviation_deg) > 30 THEN 'off_axis' ELSE 'ok' END AS finding,
       samples < 30 AS low_evidence
FROM (SELECT eci, count(ltescaoa) AS samples, sum(sin(pi() * ltescaoa / 360)) AS x,
             sum(cos(pi() * ltescaoa / 360)) AS y
      FROM ue_samples GROUP BY eci)"""
