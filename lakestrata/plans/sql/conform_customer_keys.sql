-- Conformed customer keys across CRM and ERP, with where each appears.
WITH a AS (
  SELECT upper(trim(cst_key, ' ')) AS k, trim(cst_id, ' ') AS id, 1 AS s FROM cust_info
  UNION ALL SELECT regexp_replace(upper(trim(cid, ' ')), '^ERP', ''), NULL, 2 FROM cust_az12
  UNION ALL SELECT replace(upper(trim(cid, ' ')), '-', ''), NULL, 4 FROM loc_a101)
SELECT k AS cst_key, max(id) AS cst_id, bool_or(s = 1) AS in_crm, bool_or(s = 2) AS in_erp_ref, bool_or(s = 4) AS in_erp_loc
FROM a WHERE k IS NOT NULL GROUP BY k
