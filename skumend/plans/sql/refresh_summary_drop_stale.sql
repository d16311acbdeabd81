-- A summary holding just the full recount of products.
SELECT name, CAST(COUNT(*) AS INTEGER) AS no_of_products FROM products GROUP BY name
