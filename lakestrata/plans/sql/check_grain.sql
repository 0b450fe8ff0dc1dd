-- Sales grain values (trimmed order number, trimmed product) on more than one row.
SELECT trim(sls_ord_num, ' ') AS sls_ord_num, trim(sls_prd_key, ' ') AS sls_prd_key, count(*) AS row_count
FROM sales_details GROUP BY 1, 2 HAVING count(*) > 1
