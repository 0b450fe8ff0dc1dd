-- Rows written per gold table.
SELECT 'gold_db.dim_customers' AS table_name, count(DISTINCT trim(cst_id, ' ')) + 1 AS rows FROM cust_info
UNION ALL SELECT 'gold_db.dim_products', count(DISTINCT substr(trim(prd_key, ' '), 7)) + 1 FROM prd_info
UNION ALL SELECT 'gold_db.dim_date', date_diff('day', min(d), max(d)) + 1
  FROM (SELECT CASE WHEN regexp_full_match(trim(sls_order_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_order_dt, ' '), '%Y%m%d')::DATE END AS d FROM sales_details)
UNION ALL SELECT 'gold_db.fact_sales', count(*) FROM (SELECT DISTINCT * FROM sales_details)
