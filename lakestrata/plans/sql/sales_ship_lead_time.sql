-- Order-to-ship lead time per order month of the distinct, typed sales lines.
WITH s AS (
  SELECT CASE WHEN regexp_full_match(trim(sls_order_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_order_dt, ' '), '%Y%m%d')::DATE END AS o,
         CASE WHEN regexp_full_match(trim(sls_ship_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_ship_dt, ' '), '%Y%m%d')::DATE END AS sh
  FROM (SELECT DISTINCT * FROM sales_details)),
d AS (SELECT date_trunc('month', o)::DATE AS month, date_diff('day', o, sh) AS days FROM s WHERE o IS NOT NULL AND sh IS NOT NULL)
SELECT month, count(*) AS lines, min(days) AS min_days, max(days) AS max_days, avg(days) AS avg_days,
       count(*) FILTER (WHERE days < 0) AS shipped_before_order, count(*) FILTER (WHERE days > 7) AS late_lines
FROM d GROUP BY month
