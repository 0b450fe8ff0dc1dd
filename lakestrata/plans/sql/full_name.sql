-- First and last name joined by a space, NULL parts skipped.
SELECT *, concat_ws(' ', first_name, last_name) AS full_name FROM cust_info
