-- ERP keys whose rows disagree on trimmed birth date or gender.
WITH k AS (
  SELECT regexp_replace(upper(trim(cid, ' ')), '^ERP', '') AS cst_key, trim(bdate, ' ') AS b, trim(gen, ' ') AS g
  FROM cust_az12)
SELECT cst_key, (SELECT count(*) FROM (SELECT DISTINCT b, g FROM k k2 WHERE k2.cst_key IS NOT DISTINCT FROM k1.cst_key)) AS versions,
       count(*) AS rows
FROM k k1 GROUP BY cst_key
HAVING (SELECT count(*) FROM (SELECT DISTINCT b, g FROM k k2 WHERE k2.cst_key IS NOT DISTINCT FROM k1.cst_key)) > 1
