-- Stored summary rows whose buyer holds no product.
SELECT name, CAST(no_of_products AS INTEGER) AS no_of_products FROM product_counts s
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.name IS NOT DISTINCT FROM s.name)
