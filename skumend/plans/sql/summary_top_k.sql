-- First 20 stored summary rows by buyer name, NULL names last.
SELECT name, CAST(no_of_products AS INTEGER) AS no_of_products FROM product_counts
ORDER BY name ASC NULLS LAST, no_of_products ASC
LIMIT 20
