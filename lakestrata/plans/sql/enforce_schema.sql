-- Sales text cast to the typed schema, listing the columns that failed to convert.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(trim(sls_cust_id, ' '), '-?[0-9]+') THEN try_cast(trim(sls_cust_id, ' ') AS BIGINT) END AS c_id, CASE WHEN regexp_full_match(trim(sls_order_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_order_dt, ' '), '%Y%m%d')::DATE END AS c_o, CASE WHEN regexp_full_match(trim(sls_ship_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_ship_dt, ' '), '%Y%m%d')::DATE END AS c_s,
         CASE WHEN regexp_full_match(trim(sls_due_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_due_dt, ' '), '%Y%m%d')::DATE END AS c_d, CASE WHEN regexp_full_match(trim(sls_sales, ' '), '-?[0-9]+') THEN try_cast(trim(sls_sales, ' ') AS BIGINT) END AS c_sa, CASE WHEN regexp_full_match(trim(sls_quantity, ' '), '-?[0-9]+') THEN try_cast(trim(sls_quantity, ' ') AS INTEGER) END AS c_q,
         CASE WHEN regexp_full_match(trim(sls_price, ' '), '-?[0-9]+') THEN try_cast(trim(sls_price, ' ') AS BIGINT) END AS c_p
  FROM sales_details)
SELECT sls_ord_num, sls_prd_key, c_id AS sls_cust_id, c_o AS sls_order_dt, c_s AS sls_ship_dt, c_d AS sls_due_dt,
       c_sa AS sls_sales, c_q AS sls_quantity, c_p AS sls_price,
       list_filter([
         CASE WHEN sls_cust_id IS NOT NULL AND c_id IS NULL THEN 'sls_cust_id' END,
         CASE WHEN sls_order_dt IS NOT NULL AND c_o IS NULL THEN 'sls_order_dt' END,
         CASE WHEN sls_ship_dt IS NOT NULL AND c_s IS NULL THEN 'sls_ship_dt' END,
         CASE WHEN sls_due_dt IS NOT NULL AND c_d IS NULL THEN 'sls_due_dt' END,
         CASE WHEN sls_sales IS NOT NULL AND c_sa IS NULL THEN 'sls_sales' END,
         CASE WHEN sls_quantity IS NOT NULL AND c_q IS NULL THEN 'sls_quantity' END,
         CASE WHEN sls_price IS NOT NULL AND c_p IS NULL THEN 'sls_price' END], lambda x: x IS NOT NULL) AS failed_columns
FROM t
