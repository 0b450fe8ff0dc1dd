-- is_active: 1 when the create date text parses as a date.
SELECT *, CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?')
       THEN try_cast(
         regexp_extract(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' ||
         lpad(regexp_extract(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' ||
         lpad(regexp_extract(regexp_replace(cst_create_date, '^[ \t\n\r\f\v]+', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END) IS NOT NULL THEN 1 ELSE 0 END AS is_active
FROM cust_info
