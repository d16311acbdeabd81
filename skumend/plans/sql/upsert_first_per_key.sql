-- Keyed merge without renaming: the first record per SKU replaces or adds a row.
WITH batch AS (
    SELECT DISTINCT delivery_id, line_no, name, sku, description FROM feed_rows
),
numbered AS (
    SELECT name, sku, description,
           row_number() OVER (PARTITION BY sku ORDER BY name ASC NULLS LAST, description ASC NULLS LAST) AS rn
    FROM batch
),
firsts AS (SELECT name, sku, description FROM numbered WHERE rn = 1)
SELECT name, sku, description FROM products p WHERE NOT EXISTS (SELECT 1 FROM firsts f WHERE f.sku = p.sku)
UNION ALL
SELECT name, sku, description FROM firsts
