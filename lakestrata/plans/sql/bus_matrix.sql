-- Rows of each process by whether their customer, product or date is a member of the dimension.
WITH sales AS (
SELECT trim(sls_ord_num, ' ') AS sls_ord_num, trim(sls_prd_key, ' ') AS sls_prd_key,
       trim(sls_cust_id, ' ') AS sls_cust_id,
       CASE WHEN regexp_full_match(trim(sls_order_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_order_dt, ' '), '%Y%m%d')::DATE END AS sls_order_dt,
       CASE WHEN regexp_full_match(trim(sls_ship_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_ship_dt, ' '), '%Y%m%d')::DATE END AS sls_ship_dt,
       CASE WHEN regexp_full_match(trim(sls_due_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_due_dt, ' '), '%Y%m%d')::DATE END AS sls_due_dt,
       CASE WHEN regexp_full_match(trim(sls_sales, ' '), '[+-]?[0-9]+') THEN try_cast(trim(sls_sales, ' ') AS BIGINT) END AS sls_sales,
       CASE WHEN regexp_full_match(trim(sls_quantity, ' '), '[+-]?[0-9]+') THEN try_cast(trim(sls_quantity, ' ') AS INTEGER) END AS sls_quantity,
       CASE WHEN regexp_full_match(trim(sls_price, ' '), '[+-]?[0-9]+') THEN try_cast(trim(sls_price, ' ') AS BIGINT) END AS sls_price
FROM (SELECT DISTINCT * FROM sales_details)),
first AS (SELECT file_path, min(arrived_at) AS arrived_at FROM landing_lines GROUP BY 1),
fields AS (
  SELECT [replace(trim(f, '"'), '""', '"') FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
  FROM landing_lines JOIN first USING (file_path, arrived_at) WHERE line_no > 1 AND line <> ''),
used AS (
  SELECT 'sales' AS process, sls_cust_id AS customer, sls_prd_key AS product, sls_order_dt AS day FROM sales
  UNION ALL
  SELECT 'landed_sales', trim(f[3], ' '), trim(f[2], ' '), CASE WHEN regexp_full_match(trim(f[4], ' '), '[0-9]{8}') THEN try_strptime(trim(f[4], ' '), '%Y%m%d')::DATE END FROM fields
  UNION ALL
  SELECT 'customer_changes', trim(cst_id, ' '), NULL, (changed_at AT TIME ZONE 'UTC')::DATE FROM (SELECT DISTINCT * FROM cust_updates)),
long AS (
  SELECT process, 'customer' AS dimension, customer AS value FROM used
  UNION ALL SELECT process, 'product', product FROM used WHERE process <> 'customer_changes'
  UNION ALL SELECT process, 'date', day::VARCHAR FROM used),
members AS (
  SELECT DISTINCT 'customer' AS dimension, trim(cst_id, ' ') AS value FROM cust_info
  UNION SELECT 'product', substr(trim(prd_key, ' '), 7) FROM prd_info
  UNION SELECT 'date', unnest(generate_series(min(sls_order_dt), max(sls_order_dt), INTERVAL 1 DAY))::DATE::VARCHAR FROM sales)
SELECT process, dimension, count(*) AS rows, count(m.value) AS known_rows, count(DISTINCT m.value) AS members_used
FROM long LEFT JOIN members m USING (dimension, value) GROUP BY 1, 2
