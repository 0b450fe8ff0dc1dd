-- Keys inserted, updated or deleted between the state before 2025 and the final state.
WITH feed AS (SELECT DISTINCT * REPLACE (trim(cst_id, ' ') AS cst_id) FROM (SELECT DISTINCT * FROM cust_updates) WHERE trim(cst_id, ' ') IS NOT NULL),
latest_old AS (SELECT * FROM feed WHERE changed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
               QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY changed_at DESC, change_id DESC) = 1),
latest_new AS (SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY changed_at DESC, change_id DESC) = 1),
o AS (SELECT * FROM latest_old WHERE op <> 'D'),
n AS (SELECT * FROM latest_new WHERE op <> 'D'),
j AS (
  SELECT coalesce(o.cst_id, n.cst_id) AS cst_id, o.cst_id IS NOT NULL AS in_old, n.cst_id IS NOT NULL AS in_new,
         list_filter([
           CASE WHEN o.first_name IS DISTINCT FROM n.first_name THEN 'first_name' END,
           CASE WHEN o.last_name IS DISTINCT FROM n.last_name THEN 'last_name' END,
           CASE WHEN o.cst_marital_status IS DISTINCT FROM n.cst_marital_status THEN 'cst_marital_status' END,
           CASE WHEN o.cst_gender IS DISTINCT FROM n.cst_gender THEN 'cst_gender' END,
           CASE WHEN o.cst_create_date IS DISTINCT FROM n.cst_create_date THEN 'cst_create_date' END], lambda x: x IS NOT NULL) AS ch
  FROM o FULL OUTER JOIN n ON o.cst_id = n.cst_id)
SELECT cst_id,
       CASE WHEN NOT in_old THEN 'insert' WHEN NOT in_new THEN 'delete' ELSE 'update' END AS change_type,
       CASE WHEN in_old AND in_new THEN ch ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE NOT in_old OR NOT in_new OR len(ch) > 0
