-- Load history per table.
WITH h AS (SELECT DISTINCT * FROM audit_history)
SELECT table_name, count(*) AS loads, count(*) FILTER (WHERE load_status = 'FAILED') AS failures,
       count(*) FILTER (WHERE load_status IS NULL) AS lost_records,
       coalesce(sum(row_loaded) FILTER (WHERE load_status = 'SUCCESS'), 0) AS rows_loaded,
       sum((epoch_us(load_end_time) - epoch_us(load_start_time)) / 1e6) FILTER (WHERE load_start_time IS NOT NULL AND load_end_time IS NOT NULL) AS total_seconds,
       max(load_start_time) AS last_load_start,
       arg_max(load_status, (load_start_time, CASE WHEN load_status = 'FAILED' THEN 1 ELSE 0 END))
         FILTER (WHERE load_start_time IS NOT NULL) AS last_status
FROM h GROUP BY table_name
