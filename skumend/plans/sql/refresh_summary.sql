-- The stored summary upserted with a full recount; stale names kept.
WITH fresh AS (SELECT name, CAST(COUNT(*) AS INTEGER) AS no_of_products FROM products GROUP BY name)
SELECT name, CAST(no_of_products AS INTEGER) AS no_of_products FROM product_counts s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.name IS NOT DISTINCT FROM s.name)
UNION ALL
SELECT name, no_of_products FROM fresh
