-- Every day from the first to the last valid order date.
WITH b AS (SELECT min(d) AS lo, max(d) AS hi FROM (SELECT CASE WHEN regexp_full_match(trim(sls_order_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_order_dt, ' '), '%Y%m%d')::DATE END AS d FROM sales_details)),
days AS (SELECT CAST(x AS DATE) AS d FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(x))
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS calendar_date, year(d) AS year, quarter(d) AS quarter,
       month(d) AS month, strftime(d, '%B') AS month_name, day(d) AS day_of_month, isodow(d) AS day_of_week,
       isodow(d) >= 6 AS is_weekend
FROM days
