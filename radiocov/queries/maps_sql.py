"""DuckDB reference SQL for the map queries, written for clarity rather than scale."""

from radiocov.queries.counters_sql import BEST_PER_OPERATOR

LOCATE_SAMPLES = """
WITH polar AS (
    SELECT sample_id, city, origin_x, origin_y, x AS site_x, y AS site_y,
           if(x + y IS NULL, NULL, 78.07095260416666::DOUBLE * ltesctadv) AS metres,
           [s.offset_deg FOR s IN sectors IF s.ci = eci % 256][1] AS offset_deg,
           radians(ltescaoa / 2 + coalesce(offset_deg, 0)) AS bearing
    FROM ue_samples LEFT JOIN enb_sites USING (enbid))
SELECT sample_id, city, site_x + metres * sin(bearing) AS x, site_y + metres * cos(bearing) AS y,
       trunc((x - origin_x) / 100)::INT AS grid_x, trunc((y - origin_y) / 100)::INT AS grid_y
FROM polar"""

LOCATED_SAMPLES = f"""
SELECT *, ltescrsrp - 141 AS s FROM ue_samples JOIN ({LOCATE_SAMPLES}) USING (sample_id)
WHERE x IS NOT NULL"""

GRID_COVERAGE = f"""
SELECT city, grid_x, grid_y, count(*) AS samples, count(*) FILTER (s < -110) AS weak_samples,
       avg(s) AS mean_dbm, 1 - weak_samples / samples AS coverage_rate,
       count(DISTINCT eci) AS cells, first(eci ORDER BY of_cell DESC, eci) AS main_eci
FROM (SELECT *, count(*) OVER (PARTITION BY city, grid_x, grid_y, eci) AS of_cell
      FROM ({LOCATED_SAMPLES}) WHERE s IS NOT NULL)
GROUP BY 1, 2, 3"""

GRID_RIVAL_GAPS = f"""
SELECT city, grid_x, grid_y, rival, count(*) AS samples, avg((s >= -110)::INT) AS own_rate,
       avg((level >= -110)::INT) AS rival_rate, avg(level - s) AS mean_lead_db
FROM (SELECT *, unnest(['chun', 'chte']) AS rival, unnest([chun_present, chte_present]) AS level
      FROM ({LOCATED_SAMPLES}) JOIN ({BEST_PER_OPERATOR}) USING (sample_id))
WHERE s IS NOT NULL AND level IS NOT NULL GROUP BY 1, 2, 3, 4
HAVING samples >= 5 AND 5 * sum((s >= -110)::INT) < 4 * samples
   AND 5 * sum((level >= -110)::INT) > 4 * samples"""

CELL_FOOTPRINT_AREA = f"""
SELECT eci, count(*) AS samples, count(DISTINCT (city, grid_x, grid_y)) AS squares,
       count(DISTINCT (city, grid_x, grid_y)) FILTER (s < -110) AS weak_squares
FROM ({LOCATED_SAMPLES}) GROUP BY eci"""

OVERSHOOTING_CELLS = """
WITH nearest AS (
    SELECT DISTINCT ON (a.enbid) a.enbid, b.enbid AS nearest_enbid,
           sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) AS nearest_m
    FROM enb_sites AS a JOIN enb_sites AS b ON a.city = b.city AND a.enbid != b.enbid
    WHERE nearest_m IS NOT NULL ORDER BY a.enbid, nearest_m, b.enbid)
SELECT enbid, eci, nearest_enbid, nearest_m, count(*) AS samples,
       count(*) FILTER (metres > nearest_m) AS far_samples, far_samples / samples AS far_share,
       max(metres) AS max_range_m
FROM (SELECT *, 78.07095260416666::DOUBLE * ltesctadv AS metres FROM ue_samples)
JOIN nearest USING (enbid) WHERE metres IS NOT NULL GROUP BY 1, 2, 3, 4"""

WEAK_SQUARES = f"""
SELECT city, grid_x, grid_y, weak_samples FROM ({GRID_COVERAGE})
WHERE samples >= 5 AND 5 * weak_samples > samples"""

WEAK_AREA_CLUSTERS = f"""
WITH RECURSIVE weak AS MATERIALIZED ({WEAK_SQUARES}),
reach(city, grid_x, grid_y, to_x, to_y, weak_there) AS (
    SELECT city, grid_x, grid_y, grid_x, grid_y, weak_samples FROM weak
    UNION
    SELECT reach.city, reach.grid_x, reach.grid_y, weak.grid_x, weak.grid_y, weak.weak_samples
    FROM reach JOIN weak
      ON reach.city = weak.city AND abs(to_x - weak.grid_x) <= 1 AND abs(to_y - weak.grid_y) <= 1)
SELECT city, grid_x, grid_y, min(to_x) AS area_x, first(to_y ORDER BY to_x, to_y) AS area_y,
       count(*) AS area_squares, sum(weak_there)::BIGINT AS area_weak_samples
FROM reach GROUP BY ALL"""
