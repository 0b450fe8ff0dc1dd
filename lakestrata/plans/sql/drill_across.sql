-- Sales and customer changes side by side per country and year.
WITH silver AS (
  SELECT * FROM (
    SELECT lower(trim(cst_id, ' ')) AS cst_id, lower(trim(cst_key, ' ')) AS cst_key, lower(trim(first_name, ' ')) AS first_name,
           lower(trim(last_name, ' ')) AS last_name, lower(trim(cst_marital_status, ' ')) AS ms,
           lower(trim(cst_gender, ' ')) AS g, CASE WHEN regexp_full_match(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?')
       THEN try_cast(
         regexp_extract(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' ||
         lpad(regexp_extract(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' ||
         lpad(regexp_extract(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END AS d
    FROM cust_info WHERE cst_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY d DESC NULLS LAST, cst_key DESC NULLS LAST,
      first_name DESC NULLS LAST, last_name DESC NULLS LAST, ms DESC NULLS LAST, g DESC NULLS LAST) = 1),
loc AS (
  SELECT replace(upper(trim(cid, ' ')), '-', '') AS k,
         CASE WHEN trim(cntry, ' ') = '' THEN NULL
              WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
              WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
              WHEN upper(trim(cntry, ' ')) = 'UK' THEN 'United Kingdom'
              WHEN upper(trim(cntry, ' ')) = 'FR' THEN 'France'
              ELSE trim(cntry, ' ') END AS country
  FROM loc_a101),
dimc AS (SELECT s.cst_id, (SELECT max(country) FROM loc WHERE loc.k = upper(s.cst_key)) AS country FROM silver s),
prd AS (
  SELECT replace(substr(trim(prd_key, ' '), 1, 5), '-', '_') AS cat_id, substr(trim(prd_key, ' '), 7) AS prd_code,
         CASE WHEN regexp_full_match(trim(prd_start_dt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(prd_start_dt, ' ') AS DATE) END AS s,
         CASE WHEN regexp_full_match(trim(prd_id, ' '), '[+-]?[0-9]+') THEN try_cast(trim(prd_id, ' ') AS BIGINT) END AS id
  FROM prd_info),
dimp AS (
  SELECT p.prd_code, c.cat AS category, c.subcat AS subcategory FROM (
    SELECT * FROM prd QUALIFY row_number() OVER (PARTITION BY prd_code ORDER BY s DESC NULLS LAST, id DESC NULLS LAST) = 1) p
  LEFT JOIN (SELECT trim(id, ' ') AS id, trim(cat, ' ') AS cat, trim(subcat, ' ') AS subcat FROM px_cat_g1v2) c ON c.id = p.cat_id),
fact AS (
  SELECT trim(sls_ord_num, ' ') AS order_number, trim(sls_cust_id, ' ') AS cst_id, trim(sls_prd_key, ' ') AS prd_code,
         CASE WHEN regexp_full_match(trim(sls_order_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_order_dt, ' '), '%Y%m%d')::DATE END AS order_date, CASE WHEN regexp_full_match(trim(sls_sales, ' '), '[+-]?[0-9]+') THEN try_cast(trim(sls_sales, ' ') AS BIGINT) END AS sales_amount, CASE WHEN regexp_full_match(trim(sls_quantity, ' '), '[+-]?[0-9]+') THEN try_cast(trim(sls_quantity, ' ') AS INTEGER) END AS quantity
  FROM (SELECT DISTINCT * FROM sales_details)),
s AS (SELECT c.country, year(f.order_date) AS year, coalesce(sum(f.sales_amount), 0) AS sales_amount, count(*) AS order_lines
      FROM fact f LEFT JOIN dimc c ON c.cst_id = f.cst_id WHERE f.order_date IS NOT NULL GROUP BY 1, 2),
ch AS (SELECT c.country, year(timezone('UTC', u.changed_at)) AS year, count(*) AS changes
       FROM (SELECT trim(cst_id, ' ') AS cst_id, changed_at FROM (SELECT DISTINCT * FROM cust_updates) WHERE trim(cst_id, ' ') IS NOT NULL) u
       LEFT JOIN dimc c ON c.cst_id = u.cst_id GROUP BY 1, 2)
SELECT coalesce(s.country, ch.country) AS country, CAST(coalesce(s.year, ch.year) AS INTEGER) AS year,
       coalesce(s.sales_amount, 0) AS sales_amount, coalesce(s.order_lines, 0) AS order_lines, coalesce(ch.changes, 0) AS changes
FROM s FULL OUTER JOIN ch ON s.country IS NOT DISTINCT FROM ch.country AND s.year = ch.year
