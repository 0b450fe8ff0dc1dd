-- The product table that replaced the customer table.
SELECT * FROM prd_info
