-- Active customers per first-order cohort month and months since.
WITH l AS (
  SELECT DISTINCT trim(sls_cust_id, ' ') AS c, date_trunc('month', CASE WHEN regexp_full_match(trim(sls_order_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_order_dt, ' '), '%Y%m%d')::DATE END)::DATE AS m
  FROM sales_details WHERE (CASE WHEN regexp_full_match(trim(sls_order_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_order_dt, ' '), '%Y%m%d')::DATE END) IS NOT NULL),
co AS (SELECT c, min(m) AS cohort_month FROM l GROUP BY c),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY 1)
SELECT co.cohort_month, CAST(date_diff('month', co.cohort_month, l.m) AS INTEGER) AS months_since,
       count(*) AS customers, any_value(sz.cohort_size) AS cohort_size
FROM l JOIN co USING (c) JOIN sz USING (cohort_month) GROUP BY 1, 2
