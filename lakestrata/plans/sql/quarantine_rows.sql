-- Every sales row with its status and quarantine reasons.
WITH known_c AS (SELECT DISTINCT trim(cst_id, ' ') AS k FROM cust_info WHERE cst_id IS NOT NULL),
known_p AS (SELECT DISTINCT substr(trim(prd_key, ' '), 7) AS k FROM prd_info WHERE prd_key IS NOT NULL),
t AS (
  SELECT s.*, CASE WHEN regexp_full_match(trim(sls_order_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_order_dt, ' '), '%Y%m%d')::DATE END AS o, CASE WHEN regexp_full_match(trim(sls_ship_dt, ' '), '[0-9]{8}') THEN try_strptime(trim(sls_ship_dt, ' '), '%Y%m%d')::DATE END AS sh,
         CASE WHEN regexp_full_match(trim(sls_sales, ' '), '-?[0-9]+') THEN try_cast(trim(sls_sales, ' ') AS DECIMAL(38,0)) END AS sa, CASE WHEN regexp_full_match(trim(sls_quantity, ' '), '-?[0-9]+') THEN try_cast(trim(sls_quantity, ' ') AS DECIMAL(38,0)) END AS q,
         CASE WHEN regexp_full_match(trim(sls_price, ' '), '-?[0-9]+') THEN try_cast(trim(sls_price, ' ') AS DECIMAL(38,0)) END AS p,
         trim(sls_cust_id, ' ') IN (SELECT k FROM known_c) AS ck,
         trim(sls_prd_key, ' ') IN (SELECT k FROM known_p) AS pk
  FROM sales_details s),
r AS (
  SELECT * EXCLUDE (o, sh, sa, q, p, ck, pk), list_filter([
    CASE WHEN o IS NULL THEN 'bad_order_date' END,
    CASE WHEN o IS NOT NULL AND sh IS NOT NULL AND sh < o THEN 'ship_before_order' END,
    CASE WHEN NOT coalesce(ck, false) THEN 'unknown_customer' END,
    CASE WHEN NOT coalesce(pk, false) THEN 'unknown_product' END,
    CASE WHEN NOT coalesce(sa = q * p AND sa > 0 AND q > 0 AND p > 0, false) THEN 'bad_amount' END], lambda x: x IS NOT NULL) AS reasons
  FROM t)
SELECT * EXCLUDE (reasons), CASE WHEN len(reasons) > 0 THEN 'rejected' ELSE 'accepted' END AS status, reasons FROM r
