-- is_current: 1 on the newest version per raw cst_id, ties by the other columns.
SELECT * EXCLUDE (d, rn), CASE WHEN rn = 1 THEN 1 ELSE 0 END AS is_current FROM (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY d DESC NULLS LAST,
      cst_key DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
      cst_marital_status DESC NULLS LAST, cst_gender DESC NULLS LAST, cst_create_date DESC NULLS LAST) AS rn
  FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?')
       THEN try_cast(
         regexp_extract(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' ||
         lpad(regexp_extract(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' ||
         lpad(regexp_extract(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END AS d FROM cust_info))
