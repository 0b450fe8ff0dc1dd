-- Type 2 customer history from the versions in the customer master, dated by create date.
WITH c AS (
  SELECT trim(cst_id, ' ') AS cst_id, cst_key, first_name, last_name, cst_marital_status, cst_gender, CASE WHEN regexp_full_match(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?')
       THEN try_cast(
         regexp_extract(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' ||
         lpad(regexp_extract(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' ||
         lpad(regexp_extract(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END AS d
  FROM cust_info),
k AS (
  SELECT * FROM c WHERE cst_id IS NOT NULL AND d IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cst_id, d ORDER BY cst_key DESC NULLS LAST, first_name DESC NULLS LAST,
      last_name DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gender DESC NULLS LAST) = 1),
p AS (
  SELECT *, lag(d) OVER w AS pd, lag(cst_key) OVER w AS a1, lag(first_name) OVER w AS a2, lag(last_name) OVER w AS a3,
         lag(cst_marital_status) OVER w AS a4, lag(cst_gender) OVER w AS a5
  FROM k WINDOW w AS (PARTITION BY cst_id ORDER BY d)),
v AS (
  SELECT * FROM p WHERE pd IS NULL OR cst_key IS DISTINCT FROM a1 OR first_name IS DISTINCT FROM a2
      OR last_name IS DISTINCT FROM a3 OR cst_marital_status IS DISTINCT FROM a4 OR cst_gender IS DISTINCT FROM a5)
SELECT cst_id, cst_key, first_name, last_name, cst_marital_status, cst_gender, d AS valid_from,
       lead(d) OVER (PARTITION BY cst_id ORDER BY d) AS valid_to,
       CASE WHEN lead(d) OVER (PARTITION BY cst_id ORDER BY d) IS NULL THEN 1 ELSE 0 END AS is_current
FROM v
