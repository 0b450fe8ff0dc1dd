-- Customer rows with a non-NULL cst_id.
SELECT * FROM cust_info WHERE cst_id IS NOT NULL
