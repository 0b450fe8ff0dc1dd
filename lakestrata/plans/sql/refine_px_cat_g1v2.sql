-- Product categories with every text column trimmed of spaces.
SELECT trim(id, ' ') AS id, trim(cat, ' ') AS cat, trim(subcat, ' ') AS subcat, trim(maintenance, ' ') AS maintenance
FROM px_cat_g1v2
