-- SUCCESS audit records for every successful load in the history.
SELECT batch_id, table_name, load_start_time, load_end_time, 'SUCCESS' AS load_status, row_loaded, NULL::VARCHAR AS error_message
FROM audit_history WHERE load_status = 'SUCCESS'
