"""DuckDB reference SQL for the interference queries, written for clarity rather than scale."""

from radiocov.queries.counters_sql import ENTRIES

RESOLVE_NEIGHBOURS = f"""
WITH relations AS (
    SELECT enbid, eci, ltencearfcn, ltencpci, count(*) AS entries,
           count(*) FILTER (s - n <= 6) AS close_entries
    FROM ({ENTRIES}) WHERE s + n + ltencearfcn + ltencpci IS NOT NULL GROUP BY ALL),
nearest AS (
    SELECT r.enbid, r.eci, ltencearfcn, ltencpci, cell.eci AS target_eci,
           sqrt(pow(here.x - there.x, 2) + pow(here.y - there.y, 2)) AS distance_m
    FROM relations AS r
    JOIN eutrancell_res AS cell ON earfcn = ltencearfcn AND pci = ltencpci AND cell.eci != r.eci
    JOIN enb_sites AS here ON here.enbid = r.enbid
    JOIN enb_sites AS there ON there.enbid = cell.enbid
    WHERE distance_m <= 3000
    QUALIFY row_number() OVER (PARTITION BY r.enbid, r.eci, ltencearfcn, ltencpci
                               ORDER BY distance_m, cell.eci) = 1)
SELECT * FROM relations LEFT JOIN nearest USING (enbid, eci, ltencearfcn, ltencpci)"""

CLOSE_LINKS = f"""
SELECT eci, target_eci, sum(close_entries)::BIGINT AS weight FROM ({RESOLVE_NEIGHBOURS})
WHERE target_eci IS NOT NULL AND close_entries > 0 GROUP BY ALL"""

CELL_CHANNELS = """
SELECT DISTINCT ON (eci) eci, earfcn, pci FROM eutrancell_res
WHERE earfcn IS NOT NULL AND pci IS NOT NULL ORDER BY eci, earfcn, pci"""

_CELL_SAMPLE_COUNTS = (
    "SELECT eci, count(ltescrsrp) AS cell_samples FROM ue_samples GROUP BY eci"
)

PCI_MOD3_CONFLICTS = f"""
SELECT eci, ltencpci, earfcn, pci, count(DISTINCT sample_id) AS conflict_samples, cell_samples,
       conflict_samples / cell_samples AS conflict_share
FROM ({ENTRIES}) JOIN ({CELL_CHANNELS}) USING (eci) JOIN ({_CELL_SAMPLE_COUNTS}) USING (eci)
WHERE ltencearfcn = earfcn AND ltencpci % 3 = pci % 3 AND s - n <= 6
GROUP BY eci, ltencpci, earfcn, pci, cell_samples"""

OVERLAP_CLUSTERS = f"""
WITH RECURSIVE heavy AS MATERIALIZED (
    SELECT eci, target_eci FROM ({CLOSE_LINKS}) JOIN ({_CELL_SAMPLE_COUNTS}) USING (eci)
    WHERE 5 * weight >= cell_samples),
edges(a, b) AS MATERIALIZED (SELECT * FROM (FROM heavy UNION SELECT target_eci, eci FROM heavy)),
reach(eci, other) AS (
    SELECT a, a FROM edges UNION SELECT eci, b FROM reach JOIN edges ON other = a)
SELECT eci, (SELECT count(*) FROM edges WHERE a = eci) AS links, min(other) AS cluster_id,
       count(*) AS cluster_cells
FROM reach GROUP BY eci"""

STATION_OUTAGE_IMPACT = f"""
WITH moves AS (
    SELECT DISTINCT ON (sample_id) sample_id, enbid, target_eci
    FROM ({ENTRIES}) JOIN ({RESOLVE_NEIGHBOURS}) USING (enbid, eci, ltencearfcn, ltencpci)
    WHERE s >= -110 AND n >= -110 AND distance_m > 0 ORDER BY sample_id, n DESC, target_eci),
backups AS (
    SELECT DISTINCT ON (enbid) enbid, target_eci, count(*) AS taken FROM moves
    GROUP BY 1, 2 ORDER BY enbid, taken DESC, target_eci),
stations AS (
    SELECT enbid, count(*) FILTER (ltescrsrp - 141 >= -110) AS covered, count(target_eci) AS moved
    FROM ue_samples LEFT JOIN moves USING (sample_id, enbid) GROUP BY enbid)
SELECT enbid, covered AS covered_samples, if(x + y IS NULL, NULL, covered - moved) AS lost_samples,
       lost_samples / nullif(covered, 0) AS lost_share, target_eci AS backup_eci,
       if(x + y IS NULL, NULL, coalesce(taken, 0)) AS backup_samples
FROM stations LEFT JOIN backups USING (enbid) LEFT JOIN enb_sites USING (enbid)"""
