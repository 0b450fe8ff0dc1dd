-- Landed sales per order month, by position and after naming columns and dropping copied files.
WITH first AS (SELECT file_path, min(arrived_at) AS arrived_at FROM landing_lines GROUP BY 1),
landed AS (SELECT * FROM landing_lines JOIN first USING (file_path, arrived_at)),
files AS (SELECT file_path, arrived_at, string_agg(line, chr(10) ORDER BY line_no) AS content FROM landed GROUP BY 1, 2),
originals AS (SELECT file_path FROM files QUALIFY row_number() OVER (PARTITION BY content ORDER BY arrived_at, file_path) = 1),
header AS (
  SELECT file_path, list_transform(string_split(replace(line, chr(65279), ''), ','), lambda x: lower(trim(x, ' '))) AS names
  FROM landed WHERE line_no = 1),
places AS (
  SELECT file_path, CASE WHEN len(list_filter(names, lambda x: x IN ('sls_ord_num', 'sls_prd_key', 'sls_cust_id', 'sls_order_dt', 'sls_ship_dt', 'sls_due_dt', 'sls_sales', 'sls_quantity', 'sls_price'))) = 9
    AND len(list_distinct(list_filter(names, lambda x: x IN ('sls_ord_num', 'sls_prd_key', 'sls_cust_id', 'sls_order_dt', 'sls_ship_dt', 'sls_due_dt', 'sls_sales', 'sls_quantity', 'sls_price')))) = 9
    THEN [list_position(names, 'sls_order_dt'), list_position(names, 'sls_sales')] ELSE [4, 7] END AS spot
  FROM header),
fields AS (
  SELECT file_path, [trim(replace(trim(f, '"'), '""', '"'), ' ') FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
  FROM landed WHERE line_no > 1 AND line <> ''),
raw AS (
  SELECT f[4] AS day, f[7] AS amount, false AS repaired FROM fields
  UNION ALL SELECT f[spot[1]], f[spot[2]], true FROM fields JOIN originals USING (file_path) LEFT JOIN places USING (file_path)),
typed AS (
  SELECT repaired, CASE WHEN regexp_full_match(day, '[0-9]{8}') THEN date_trunc('month', try_strptime(day, '%Y%m%d'))::DATE END AS month,
         CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+') THEN try_cast(amount AS BIGINT) END AS amount FROM raw)
SELECT month, count(*) FILTER (WHERE NOT repaired) AS lines_before, count(*) FILTER (WHERE repaired) AS lines_after,
       coalesce(sum(amount) FILTER (WHERE NOT repaired), 0)::BIGINT AS revenue_before, coalesce(sum(amount) FILTER (WHERE repaired), 0)::BIGINT AS revenue_after
FROM typed GROUP BY 1
