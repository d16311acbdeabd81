-- Live buyers the stored summary lacks.
WITH fresh AS (SELECT name, CAST(COUNT(*) AS INTEGER) AS no_of_products FROM products GROUP BY name)
SELECT name, no_of_products FROM fresh f
WHERE NOT EXISTS (SELECT 1 FROM product_counts s WHERE s.name IS NOT DISTINCT FROM f.name)
