-- Product versions typed, key split, current version flagged per product code.
WITH t AS (
  SELECT CASE WHEN regexp_full_match(trim(prd_id, ' '), '[+-]?[0-9]+') THEN try_cast(trim(prd_id, ' ') AS BIGINT) END AS prd_id,
         replace(substr(trim(prd_key, ' '), 1, 5), '-', '_') AS cat_id,
         substr(trim(prd_key, ' '), 7) AS prd_code,
         trim(prd_nm, ' ') AS prd_nm,
         CASE WHEN regexp_full_match(trim(prd_cost, ' '), '-?[0-9]+') THEN try_cast(trim(prd_cost, ' ') AS INTEGER) END AS prd_cost,
         nullif(upper(trim(prd_line, ' ')), '') AS prd_line,
         CASE WHEN regexp_full_match(trim(prd_start_dt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(prd_start_dt, ' ') AS DATE) END AS prd_start_dt,
         CASE WHEN regexp_full_match(trim(prd_end_dt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(prd_end_dt, ' ') AS DATE) END AS prd_end_dt
  FROM prd_info)
SELECT *, CASE WHEN row_number() OVER (PARTITION BY prd_code ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST) = 1
               THEN 1 ELSE 0 END AS is_current
FROM t
