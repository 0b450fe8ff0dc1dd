-- Failing-row counts of the data quality checks on customers and sales.
WITH c AS (SELECT count(*) AS n FROM cust_info),
s AS (SELECT count(*) AS n FROM sales_details),
ids AS (SELECT trim(cst_id, ' ') AS k, count(*) AS n FROM cust_info WHERE cst_id IS NOT NULL GROUP BY 1),
known AS (SELECT DISTINCT trim(cst_id, ' ') AS k FROM cust_info WHERE cst_id IS NOT NULL),
amt AS (
  SELECT CASE WHEN regexp_full_match(trim(sls_sales, ' '), '-?[0-9]+') THEN try_cast(trim(sls_sales, ' ') AS DECIMAL(38,0)) END AS sa, CASE WHEN regexp_full_match(trim(sls_quantity, ' '), '-?[0-9]+') THEN try_cast(trim(sls_quantity, ' ') AS DECIMAL(38,0)) END AS q,
         CASE WHEN regexp_full_match(trim(sls_price, ' '), '-?[0-9]+') THEN try_cast(trim(sls_price, ' ') AS DECIMAL(38,0)) END AS p, trim(sls_cust_id, ' ') AS cid FROM sales_details)
SELECT 'cst_id_not_null' AS check_name, 'cust_info' AS table_name, 'cst_id' AS column_name,
       (SELECT count(*) FROM cust_info WHERE cst_id IS NULL) AS failed_rows, (SELECT n FROM c) AS total_rows
UNION ALL SELECT 'cst_id_unique', 'cust_info', 'cst_id', (SELECT coalesce(sum(n), 0) FROM ids WHERE n > 1), (SELECT n FROM c)
UNION ALL SELECT 'marital_allowed', 'cust_info', 'cst_marital_status',
       (SELECT count(*) FROM cust_info WHERE coalesce(cst_marital_status NOT IN ('M', 'S'), true)), (SELECT n FROM c)
UNION ALL SELECT 'gender_allowed', 'cust_info', 'cst_gender',
       (SELECT count(*) FROM cust_info WHERE coalesce(cst_gender NOT IN ('M', 'F'), true)), (SELECT n FROM c)
UNION ALL SELECT 'create_date_valid', 'cust_info', 'cst_create_date',
       (SELECT count(*) FROM cust_info WHERE (CASE WHEN regexp_full_match(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?')
       THEN try_cast(
         regexp_extract(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' ||
         lpad(regexp_extract(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' ||
         lpad(regexp_extract(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END) IS NULL), (SELECT n FROM c)
UNION ALL SELECT 'customer_known', 'sales_details', 'sls_cust_id',
       (SELECT count(*) FROM amt WHERE cid IS NULL OR cid NOT IN (SELECT k FROM known)), (SELECT n FROM s)
UNION ALL SELECT 'quantity_range', 'sales_details', 'sls_quantity',
       (SELECT count(*) FROM amt WHERE NOT coalesce(q BETWEEN 1 AND 1000, false)), (SELECT n FROM s)
UNION ALL SELECT 'sales_equals_quantity_price', 'sales_details', 'sls_sales',
       (SELECT count(*) FROM amt WHERE NOT coalesce(sa = q * p, false)), (SELECT n FROM s)
