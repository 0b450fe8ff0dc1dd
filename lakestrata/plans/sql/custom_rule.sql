-- Customer rows where at least one of first and last name is not blank.
SELECT * FROM cust_info
WHERE NOT (coalesce(trim(first_name, ' ') = '', true) AND coalesce(trim(last_name, ' ') = '', true))
