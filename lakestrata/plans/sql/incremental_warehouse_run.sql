-- Landed sales lines by order month and the customer's latest gender, in one pass over all input.
WITH feed AS (SELECT DISTINCT * REPLACE (trim(cst_id, ' ') AS cst_id) FROM (SELECT DISTINCT * FROM cust_updates) WHERE trim(cst_id, ' ') IS NOT NULL),
start AS (
  SELECT trim(cst_id, ' ') AS cst_id, cst_gender
  FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?')
       THEN try_cast(
         regexp_extract(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' ||
         lpad(regexp_extract(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' ||
         lpad(regexp_extract(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END AS d FROM cust_info WHERE trim(cst_id, ' ') IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY trim(cst_id, ' ') ORDER BY d DESC NULLS LAST, cst_key DESC NULLS LAST,
      first_name DESC NULLS LAST, last_name DESC NULLS LAST, cst_marital_status DESC NULLS LAST,
      cst_gender DESC NULLS LAST, cst_create_date DESC NULLS LAST, cst_id DESC NULLS LAST) = 1),
latest AS (SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY changed_at DESC, change_id DESC) = 1),
customers AS (
  SELECT cst_id, CASE lower(trim(cst_gender, ' ')) WHEN 'm' THEN 'Male' WHEN 'male' THEN 'Male'
         WHEN 'f' THEN 'Female' WHEN 'female' THEN 'Female' ELSE 'N/A' END AS gender
  FROM (SELECT cst_id, cst_gender FROM latest WHERE op <> 'D'
        UNION ALL SELECT * FROM start WHERE cst_id NOT IN (SELECT cst_id FROM latest))),
first_delivery AS (SELECT file_path, min(arrived_at) AS arrived_at FROM landing_lines GROUP BY 1),
fields AS (
  SELECT [replace(trim(f, '"'), '""', '"') FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
  FROM landing_lines JOIN first_delivery USING (file_path, arrived_at) WHERE line_no > 1 AND line <> ''),
sales AS (
  SELECT trim(f[3], ' ') AS cst_id,
         CASE WHEN regexp_full_match(trim(f[4], ' '), '[0-9]{8}') THEN try_strptime(trim(f[4], ' '), '%Y%m%d')::DATE END AS order_date,
         CASE WHEN regexp_full_match(trim(f[7], ' '), '[+-]?[0-9]+') THEN try_cast(trim(f[7], ' ') AS BIGINT) END AS amount
  FROM fields)
SELECT date_trunc('month', order_date)::DATE AS month, gender, count(*) AS lines, coalesce(sum(amount), 0)::BIGINT AS revenue
FROM sales LEFT JOIN customers USING (cst_id) GROUP BY 1, 2
