-- Type 2 customer history from the change feed.
WITH feed AS (SELECT DISTINCT * REPLACE (trim(cst_id, ' ') AS cst_id) FROM (SELECT DISTINCT * FROM cust_updates) WHERE trim(cst_id, ' ') IS NOT NULL),
p AS (
  SELECT *, lag(op) OVER w AS p_op,
         lag(first_name) OVER w AS p1, lag(last_name) OVER w AS p2, lag(cst_marital_status) OVER w AS p3,
         lag(cst_gender) OVER w AS p4, lag(cst_create_date) OVER w AS p5, lag(change_id) OVER w AS p_id
  FROM feed WINDOW w AS (PARTITION BY cst_id ORDER BY changed_at, change_id)),
b AS (
  SELECT *, op <> 'D' AND (p_id IS NULL OR p_op = 'D' OR first_name IS DISTINCT FROM p1 OR last_name IS DISTINCT FROM p2
         OR cst_marital_status IS DISTINCT FROM p3 OR cst_gender IS DISTINCT FROM p4 OR cst_create_date IS DISTINCT FROM p5) AS opens
  FROM p),
e AS (SELECT *, lead(changed_at) OVER (PARTITION BY cst_id ORDER BY changed_at, change_id) AS valid_to
      FROM b WHERE opens OR op = 'D')
SELECT cst_id, first_name, last_name, cst_marital_status, cst_gender, cst_create_date,
       changed_at AS valid_from, valid_to, CASE WHEN valid_to IS NULL THEN 1 ELSE 0 END AS is_current, change_id
FROM e WHERE opens
