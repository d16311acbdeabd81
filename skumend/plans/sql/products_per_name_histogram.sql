-- For each per-buyer count k, how many buyers hold exactly k products.
SELECT CAST(k AS INTEGER) AS no_of_products, CAST(COUNT(*) AS BIGINT) AS buyers
FROM (SELECT name, COUNT(*) AS k FROM products WHERE name IS NOT NULL GROUP BY name)
GROUP BY k
