-- Distinct sales rows with trimmed keys and typed dates and amounts.
SELECT trim(sls_ord_num, ' ') AS sls_ord_num, trim(sls_prd_key, ' ') AS sls_prd_key,
       trim(sls_cust_id, ' ') AS sls_cust_id,
       CASE WHEN regexp_full_match(trim(sls_order_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_order_dt, ' '), '%Y%m%d')::DATE END AS sls_order_dt,
       CASE WHEN regexp_full_match(trim(sls_ship_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_ship_dt, ' '), '%Y%m%d')::DATE END AS sls_ship_dt,
       CASE WHEN regexp_full_match(trim(sls_due_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_due_dt, ' '), '%Y%m%d')::DATE END AS sls_due_dt,
       CASE WHEN regexp_full_match(trim(sls_sales, ' '), '[+-]?[0-9]+') THEN try_cast(trim(sls_sales, ' ') AS BIGINT) END AS sls_sales,
       CASE WHEN regexp_full_match(trim(sls_quantity, ' '), '[+-]?[0-9]+') THEN try_cast(trim(sls_quantity, ' ') AS INTEGER) END AS sls_quantity,
       CASE WHEN regexp_full_match(trim(sls_price, ' '), '[+-]?[0-9]+') THEN try_cast(trim(sls_price, ' ') AS BIGINT) END AS sls_price
FROM (SELECT DISTINCT * FROM sales_details)
