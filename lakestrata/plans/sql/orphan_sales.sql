-- Sales customer ids and product codes unknown to the CRM masters, with line counts.
SELECT 'customer' AS kind, trim(sls_cust_id, ' ') AS key_value, count(*) AS lines
FROM sales_details
WHERE trim(sls_cust_id, ' ') IS NULL
   OR trim(sls_cust_id, ' ') NOT IN (SELECT trim(cst_id, ' ') FROM cust_info WHERE cst_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'product', trim(sls_prd_key, ' '), count(*)
FROM sales_details
WHERE trim(sls_prd_key, ' ') IS NULL
   OR trim(sls_prd_key, ' ') NOT IN (SELECT substr(trim(prd_key, ' '), 7) FROM prd_info WHERE prd_key IS NOT NULL)
GROUP BY 2
