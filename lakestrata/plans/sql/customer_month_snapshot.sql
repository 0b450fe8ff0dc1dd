-- Orders and revenue per customer and month, looked up for every month of a calendar.
WITH s AS (
SELECT trim(sls_ord_num, ' ') AS sls_ord_num, trim(sls_prd_key, ' ') AS sls_prd_key,
       trim(sls_cust_id, ' ') AS sls_cust_id,
       CASE WHEN regexp_full_match(trim(sls_order_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_order_dt, ' '), '%Y%m%d')::DATE END AS sls_order_dt,
       CASE WHEN regexp_full_match(trim(sls_ship_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_ship_dt, ' '), '%Y%m%d')::DATE END AS sls_ship_dt,
       CASE WHEN regexp_full_match(trim(sls_due_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_due_dt, ' '), '%Y%m%d')::DATE END AS sls_due_dt,
       CASE WHEN regexp_full_match(trim(sls_sales, ' '), '[+-]?[0-9]+') THEN try_cast(trim(sls_sales, ' ') AS BIGINT) END AS sls_sales,
       CASE WHEN regexp_full_match(trim(sls_quantity, ' '), '[+-]?[0-9]+') THEN try_cast(trim(sls_quantity, ' ') AS INTEGER) END AS sls_quantity,
       CASE WHEN regexp_full_match(trim(sls_price, ' '), '[+-]?[0-9]+') THEN try_cast(trim(sls_price, ' ') AS BIGINT) END AS sls_price
FROM (SELECT DISTINCT * FROM sales_details)),
m AS (
  SELECT sls_cust_id AS cst_id, date_trunc('month', sls_order_dt)::DATE AS active, count(DISTINCT sls_ord_num) AS orders, coalesce(sum(sls_sales), 0) AS revenue
  FROM s WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2),
calendar AS (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2026-12-01', INTERVAL 1 MONTH))::DATE AS month)
SELECT cst_id, month, coalesce(sum(orders) FILTER (WHERE active = month), 0)::BIGINT AS orders,
       coalesce(sum(revenue) FILTER (WHERE active = month), 0)::BIGINT AS revenue,
       sum(revenue)::BIGINT AS revenue_to_date, date_diff('month', max(active), month)::INT AS months_since_order
FROM calendar JOIN m ON active <= month GROUP BY 1, 2
