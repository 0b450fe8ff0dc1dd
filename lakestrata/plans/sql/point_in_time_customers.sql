-- Customers as they stood at 2024-06-30T00:00:00Z from the change feed.
WITH feed AS (SELECT DISTINCT * REPLACE (trim(cst_id, ' ') AS cst_id) FROM (SELECT DISTINCT * FROM cust_updates) WHERE trim(cst_id, ' ') IS NOT NULL),
latest AS (SELECT * FROM feed WHERE changed_at <= TIMESTAMPTZ '2024-06-30 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT cst_id, first_name, last_name, cst_marital_status, cst_gender, cst_create_date, changed_at
FROM latest WHERE op <> 'D'
