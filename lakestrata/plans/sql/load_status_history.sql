-- Periods of equal load status per table, by counting changes of status in time order.
WITH h AS (SELECT DISTINCT * FROM audit_history WHERE load_end_time IS NOT NULL AND load_status IS NOT NULL),
marked AS (SELECT *, lag(load_status) OVER w IS DISTINCT FROM load_status AS opens FROM h
           WINDOW w AS (PARTITION BY table_name ORDER BY load_end_time, batch_id)),
numbered AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY table_name ORDER BY load_end_time, batch_id) AS period FROM marked),
periods AS (SELECT table_name, period, min(load_status) AS load_status, min(load_end_time) AS valid_from,
                   min(batch_id) FILTER (WHERE opens) AS batch_id, count(*) AS loads FROM numbered GROUP BY 1, 2)
SELECT table_name, load_status, valid_from, lead(valid_from) OVER w AS valid_to,
       CASE WHEN lead(valid_from) OVER w IS NULL THEN 1 ELSE 0 END AS is_current, batch_id, loads
FROM periods WINDOW w AS (PARTITION BY table_name ORDER BY period)
