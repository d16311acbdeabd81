-- Products per buyer, NULL names as one group.
SELECT name, CAST(COUNT(*) AS INTEGER) AS no_of_products FROM products GROUP BY name
