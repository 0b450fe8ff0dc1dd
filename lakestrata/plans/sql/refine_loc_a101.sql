-- ERP locations with the CRM key and one name per country, distinct.
SELECT DISTINCT replace(upper(trim(cid, ' ')), '-', '') AS cst_key,
       CASE WHEN trim(cntry, ' ') = '' THEN NULL
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN upper(trim(cntry, ' ')) = 'UK' THEN 'United Kingdom'
            WHEN upper(trim(cntry, ' ')) = 'FR' THEN 'France'
            ELSE trim(cntry, ' ') END AS country
FROM loc_a101
