-- Gender codes to Male, Female or N/A (no trimming).
SELECT cst_id, cst_key, first_name, last_name, cst_marital_status,
       CASE WHEN lower(cst_gender) IN ('m', 'male') THEN 'Male'
            WHEN lower(cst_gender) IN ('f', 'female') THEN 'Female' ELSE 'N/A' END AS cst_gender,
       cst_create_date
FROM cust_info
