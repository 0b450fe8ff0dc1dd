-- One copy of each distinct sales row.
SELECT DISTINCT * FROM sales_details
