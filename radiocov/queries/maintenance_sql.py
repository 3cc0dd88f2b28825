"""DuckDB reference SQL for the maintained tables, computed as a full refresh."""

from radiocov.queries.counters_sql import (
    NEIGHBOUR_ROLLUP,
    SERVING_COUNTERS,
    TOP_NEIGHBOURS,
)
from radiocov.queries.reports_sql import MONTHLY_OPERATOR_ROLLUP

UPSERT_REDELIVERIES = f"""
WITH winners AS (
    SELECT enbid, starttime, doc_id, count(*) OVER (PARTITION BY enbid, starttime) AS deliveries
    FROM ue_samples GROUP BY enbid, starttime, doc_id
    QUALIFY row_number() OVER (PARTITION BY enbid, starttime
                               ORDER BY count(*) DESC, doc_id DESC) = 1)
SELECT enbid, starttime, eci, doc_id, COLUMNS('^sc_'), deliveries
FROM ({SERVING_COUNTERS}) JOIN winners USING (enbid, starttime, doc_id)"""

PUBLISH_ROLLUPS = f"""
SELECT table_name, starttime, count(*) AS row_count, sum(counted)::BIGINT AS samples
FROM (SELECT 'nccmpcounter_' || grain[1], starttime, nc_rsrp_count FROM ({NEIGHBOUR_ROLLUP})
      UNION ALL SELECT 'nccmpcounter_top10', starttime, nc_rsrp_count FROM ({TOP_NEIGHBOURS})
      UNION ALL SELECT 'cmpcounter_m', starttime, rsrp_count_cmcc FROM ({MONTHLY_OPERATOR_ROLLUP})
) AS rollups(table_name, starttime, counted)
GROUP BY ALL"""

COUNTER_CONSISTENCY = """
SELECT starttime::DATE AS report_day, count(*) AS counter_rows,
       count(*) - count(DISTINCT (starttime, enbid, eci)) AS repeated_rows,
       count(*) FILTER (date_diff('hour', starttime, loaded_at) >= 4) AS late_rows,
       count(*) FILTER (eci // 256 != enbid) AS foreign_station_rows,
       count(*) FILTER (weak_cmcc > count_cmcc OR weak_inter_cmcc > count_inter_cmcc
                        OR weak_chun_110 NOT BETWEEN weak_chun_113 AND count_chun
                        OR weak_chte_110 NOT BETWEEN weak_chte_113 AND count_chte)
           AS impossible_count_rows,
       count(*) FILTER (avg_cmcc NOT BETWEEN -141 * count_cmcc AND -44 * count_cmcc
                        OR avg_chun_nume NOT BETWEEN -141 * count_chun AND -44 * count_chun
                        OR avg_chte_nume NOT BETWEEN -141 * count_chte AND -44 * count_chte
                        OR avg_inter_cmcc_nume
                           NOT BETWEEN -141 * count_inter_cmcc AND -44 * count_inter_cmcc)
           AS impossible_level_rows
FROM (SELECT starttime, loaded_at, enbid, eci, coalesce(COLUMNS('^rsrp_(.*)'), 0) AS '\\1'
      FROM cmpcounter)
GROUP BY ALL"""
