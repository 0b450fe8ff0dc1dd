-- FAILED audit records for every failed load in the history.
SELECT batch_id, table_name, load_start_time, load_end_time, 'FAILED' AS load_status, 0::BIGINT AS row_loaded, error_message
FROM audit_history WHERE load_status = 'FAILED'
