-- Stored summary rows with the live count of the same name where there is one.
WITH fresh AS (SELECT name, COUNT(*) AS n FROM products GROUP BY name)
SELECT s.name, CAST(COALESCE(f.n, s.no_of_products) AS INTEGER) AS no_of_products
FROM product_counts s LEFT JOIN fresh f ON f.name IS NOT DISTINCT FROM s.name
