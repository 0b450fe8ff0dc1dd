-- Order lines with a finite quantity and price above 0, by the buyer's region, brand and order year.
SELECT r_name AS region, p_brand AS brand, year(o_orderdate)::INTEGER AS year, count(*) AS lines,
       sum(l_quantity)::DOUBLE AS quantity, sum(l_extendedprice)::DOUBLE AS amount
FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey LEFT JOIN part ON l_partkey = p_partkey
WHERE l_quantity > 0 AND l_extendedprice > 0 AND isfinite(l_quantity::DOUBLE) AND isfinite(l_extendedprice::DOUBLE)
GROUP BY ALL
