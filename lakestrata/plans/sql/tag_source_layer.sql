-- Every customer row tagged with the layer it was refined from.
SELECT *, 'bronze' AS source_layer FROM cust_info
