-- Per table: last successful load end, last attempt end, failures since that success, hours behind the newest load.
WITH h AS (SELECT DISTINCT * FROM audit_history),
per AS (SELECT table_name, max(load_end_time) FILTER (WHERE load_status = 'SUCCESS') AS last_success_end,
               max(load_end_time) AS last_attempt_end FROM h GROUP BY 1),
newest AS (SELECT max(load_end_time) AS n FROM h)
SELECT p.table_name, p.last_success_end, p.last_attempt_end,
       (SELECT count(*) FROM h WHERE h.table_name = p.table_name AND h.load_status = 'FAILED'
          AND (p.last_success_end IS NULL OR h.load_end_time > p.last_success_end)) AS failures_since_success,
       (epoch_us((SELECT n FROM newest)) - epoch_us(p.last_success_end)) / 3600e6 AS hours_behind
FROM per p
