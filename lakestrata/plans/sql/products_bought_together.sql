-- Pairs of products that share an order, and the lift of each pair.
WITH held AS (SELECT DISTINCT trim(sls_ord_num, ' ') AS o, trim(sls_prd_key, ' ') AS p FROM sales_details),
each_product AS (SELECT p, count(*) AS n FROM held GROUP BY p),
pairs AS (SELECT a.p AS a, b.p AS b, count(*) AS n FROM held a JOIN held b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2)
SELECT a AS prd_code_a, b AS prd_code_b, pairs.n AS orders_together, x.n AS orders_a, y.n AS orders_b,
       pairs.n::DOUBLE * (SELECT count(DISTINCT o) FROM held) / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN each_product x ON x.p = a JOIN each_product y ON y.p = b
