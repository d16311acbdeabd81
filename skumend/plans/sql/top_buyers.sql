-- The 20 buyers holding the most products.
WITH counts AS (SELECT name, COUNT(*) AS n FROM products WHERE name IS NOT NULL GROUP BY name)
SELECT name, CAST(n AS INTEGER) AS no_of_products, CAST(row_number() OVER (ORDER BY n DESC, name ASC) AS INTEGER) AS rank
FROM counts
ORDER BY n DESC, name ASC
LIMIT 20
