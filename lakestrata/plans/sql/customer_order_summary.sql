-- Buying summary per customer of the distinct, typed sales lines.
WITH s AS (
  SELECT trim(sls_ord_num, ' ') AS o, trim(sls_cust_id, ' ') AS cst_id, CASE WHEN regexp_full_match(trim(sls_order_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_order_dt, ' '), '%Y%m%d')::DATE END AS d,
         CASE WHEN regexp_full_match(trim(sls_sales, ' '), '[+-]?[0-9]+') THEN try_cast(trim(sls_sales, ' ') AS BIGINT) END AS sa,
         CASE WHEN regexp_full_match(trim(sls_quantity, ' '), '[+-]?[0-9]+') THEN try_cast(trim(sls_quantity, ' ') AS INTEGER) END AS q
  FROM (SELECT DISTINCT * FROM sales_details))
SELECT cst_id, min(d) AS first_order_date, max(d) AS last_order_date, count(DISTINCT o) AS orders, count(*) AS lines,
       coalesce(sum(sa), 0) AS revenue, sum(q) AS quantity
FROM s GROUP BY cst_id
