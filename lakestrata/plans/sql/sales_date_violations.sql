-- One row per sales line and broken date-order rule.
WITH t AS (
  SELECT sls_ord_num, sls_prd_key, CASE WHEN regexp_full_match(trim(sls_order_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_order_dt, ' '), '%Y%m%d')::DATE END AS order_date,
         CASE WHEN regexp_full_match(trim(sls_ship_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_ship_dt, ' '), '%Y%m%d')::DATE END AS ship_date, CASE WHEN regexp_full_match(trim(sls_due_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_due_dt, ' '), '%Y%m%d')::DATE END AS due_date
  FROM sales_details)
SELECT *, 'ship_before_order' AS violation FROM t WHERE ship_date < order_date
UNION ALL SELECT *, 'due_before_order' FROM t WHERE due_date < order_date
UNION ALL SELECT *, 'ship_after_due' FROM t WHERE ship_date > due_date
