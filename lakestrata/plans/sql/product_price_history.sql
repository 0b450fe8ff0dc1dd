-- Product cost history with validity from consecutive start dates.
WITH v AS (
  SELECT substr(trim(prd_key, ' '), 7) AS prd_code,
         CASE WHEN regexp_full_match(trim(prd_id, ' '), '[+-]?[0-9]+') THEN try_cast(trim(prd_id, ' ') AS BIGINT) END AS prd_id,
         CASE WHEN regexp_full_match(trim(prd_cost, ' '), '-?[0-9]+') THEN try_cast(trim(prd_cost, ' ') AS INTEGER) END AS cost, CASE WHEN regexp_full_match(trim(prd_start_dt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(prd_start_dt, ' ') AS DATE) END AS valid_from
  FROM prd_info)
SELECT prd_code, prd_id, cost, valid_from,
       lead(valid_from) OVER w AS valid_to, CASE WHEN lead(valid_from) OVER w IS NULL THEN 1 ELSE 0 END AS is_current
FROM v WHERE valid_from IS NOT NULL
WINDOW w AS (PARTITION BY prd_code ORDER BY valid_from, prd_id NULLS LAST)
