-- Latest change per raw cst_id (NULL ids form one group), by changed_at then change_id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY cst_id ORDER BY changed_at DESC NULLS LAST, change_id DESC NULLS LAST) AS rn
  FROM cust_updates)
WHERE rn = 1
