-- Every text column trimmed of spaces and lower-cased.
SELECT lower(trim(cst_id, ' ')) AS cst_id, lower(trim(cst_key, ' ')) AS cst_key,
       lower(trim(first_name, ' ')) AS first_name, lower(trim(last_name, ' ')) AS last_name,
       lower(trim(cst_marital_status, ' ')) AS cst_marital_status,
       lower(trim(cst_gender, ' ')) AS cst_gender, lower(trim(cst_create_date, ' ')) AS cst_create_date
FROM cust_info
