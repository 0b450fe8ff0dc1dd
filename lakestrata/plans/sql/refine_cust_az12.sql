-- ERP reference rows with the CRM key, typed birth date and standard gender, distinct.
SELECT DISTINCT regexp_replace(upper(trim(cid, ' ')), '^ERP', '') AS cst_key,
       CASE WHEN regexp_full_match(trim(bdate, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_cast(trim(bdate, ' ') AS DATE) <= DATE '2026-12-31' THEN try_cast(trim(bdate, ' ') AS DATE) END AS birth_date,
       CASE WHEN lower(trim(gen, ' ')) IN ('m', 'male') THEN 'Male'
            WHEN lower(trim(gen, ' ')) IN ('f', 'female') THEN 'Female' ELSE 'N/A' END AS gender
FROM cust_az12
