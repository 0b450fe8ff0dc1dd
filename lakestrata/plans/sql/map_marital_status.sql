-- Marital status codes to Married, Single or Unknown (no trimming).
SELECT cst_id, cst_key, first_name, last_name,
       CASE WHEN lower(cst_marital_status) IN ('m', 'married') THEN 'Married'
            WHEN lower(cst_marital_status) IN ('s', 'single') THEN 'Single' ELSE 'Unknown' END AS cst_marital_status,
       cst_gender, cst_create_date
FROM cust_info
