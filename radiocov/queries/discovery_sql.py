"""DuckDB reference SQL for the ledger queries, except those that need the GBK-encoded registry."""

BACKFILL_MANIFEST = r"""
WITH parts AS (
    SELECT *, unnest(regexp_extract(folder, '^/backup/(\d+)/(\d+)/MRO/([^/]+)$',
                                    ['manager', 'server', 'date_folder']))
    FROM remote_listing WHERE source_id IS NULL AND kind = 'file'),
dates AS (
    SELECT unnest(generate_series(DATE '2024-01-22', DATE '2024-02-02', INTERVAL 1 DAY))::DATE
           AS file_date),
managers(manager, vendor) AS (
    VALUES ('41', 'HUAWEI'), ('42', 'HUAWEI'), ('43', 'HUAWEI'),
           ('51', 'ZTE'), ('52', 'ZTE'), ('61', 'POTEVO'))
SELECT folder || '/' || file_name AS source_path, vendor, server::BIGINT AS nid, file_date,
       concat_ws('/', '/stage', strftime(file_date, '%Y%m%d'), server, file_name) AS staging_path,
       max(size_bytes) AS size_bytes
FROM parts JOIN managers USING (manager)
JOIN dates ON date_folder = if(vendor = 'HUAWEI', strftime(file_date, '%Y%m%d'), file_date::TEXT)
WHERE file_date NOT IN ('2024-01-27', '2024-01-28') GROUP BY ALL"""

LEDGER_PROGRESS = """
SELECT nid, filename, filetime, tasksend,
       greatest(taskbegin, (SELECT max(stamped_at) FROM task_events AS e
                            WHERE e.filename = f.filename AND e.nid = f.nid
                              AND stage = 'taskbegin')) AS taskbegin,
       greatest(taskend, (SELECT max(stamped_at) FROM task_events AS e
                          WHERE e.filename = f.filename AND e.nid = f.nid
                            AND stage = 'taskend')) AS taskend,
       status
FROM filelist AS f"""

STALLED_TASKS = f"""
WITH tasks AS (
    SELECT filename, nid, count(DISTINCT tasksend)::INT AS sends,
           greatest(max(tasksend), max(taskbegin)) AS last_activity
    FROM ({LEDGER_PROGRESS}) GROUP BY ALL HAVING max(taskend) IS NULL)
SELECT *, last_activity + to_hours([2, 4, 8, 16][least(sends, 4)]) AS due_at,
       if(due_at > TIMESTAMP '2024-02-03 01:20:00', 'waiting', if(sends < 4, 'due', 'given_up'))
           AS verdict
FROM tasks"""

LEDGER_LATENCY = """
WITH days AS (
    SELECT nid, filetime::DATE AS file_day, count(*) AS dispatches,
           count(DISTINCT filename) AS files, count(taskend) AS finished,
           list_sort(list(epoch(taskbegin - tasksend)) FILTER (taskbegin >= tasksend)) AS waits,
           list_sort(list(epoch(taskend - taskbegin)) FILTER (taskend >= taskbegin)) AS runs
    FROM filelist GROUP BY ALL)
SELECT * EXCLUDE (waits, runs),
       waits[(len(waits) * 50 + 99) // 100] AS wait_p50,
       waits[(len(waits) * 95 + 99) // 100] AS wait_p95,
       runs[(len(runs) * 50 + 99) // 100] AS run_p50,
       runs[(len(runs) * 95 + 99) // 100] AS run_p95
FROM days"""

LEDGER_BACKLOG = """
WITH tasks AS (
    SELECT nid, date_trunc('hour', min(tasksend)) AS opens,
           if(count(taskend) = 0, NULL, date_trunc('hour', greatest(min(taskend), min(tasksend))))
               AS closes
    FROM filelist GROUP BY nid, filename),
hours AS (
    SELECT nid, unnest((SELECT generate_series(date_trunc('hour', min(tasksend)), max(tasksend),
                                               INTERVAL 1 HOUR) FROM filelist)) AS hour_start
    FROM (SELECT DISTINCT nid FROM filelist))
SELECT nid, hour_start, count(*) FILTER (opens = hour_start) AS opened,
       count(*) FILTER (closes = hour_start) AS closed,
       count(*) FILTER (opens <= hour_start AND coalesce(closes > hour_start, true)) AS backlog
FROM hours JOIN tasks USING (nid) GROUP BY ALL"""

DELIVERY_GAPS = r"""
WITH delivered AS (
    SELECT DISTINCT nid, date_trunc('hour', filetime) AS delivery,
           array_to_string([if(regexp_full_match(run, '\d{14}'), '*', run)
                            FOR run IN regexp_extract_all(parse_filename(filename), '\d+|\D+')],
                           '') AS feed
    FROM filelist)
SELECT nid, feed, delivery + INTERVAL 1 HOUR AS first_hour,
       lead(delivery) OVER (PARTITION BY nid, feed ORDER BY delivery) - to_hours(1) AS last_hour,
       date_diff('hour', first_hour, last_hour) + 1 AS missing_hours
FROM delivered QUALIFY missing_hours >= 1"""
