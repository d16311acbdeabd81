-- Products after the whole job: rename, keep the first per resulting SKU, upsert.
WITH batch AS (
    SELECT DISTINCT delivery_id, line_no, name, sku, description FROM feed_rows
),
numbered AS (
    SELECT name, sku, description,
           row_number() OVER (PARTITION BY sku ORDER BY name ASC NULLS LAST, description ASC NULLS LAST) AS rn
    FROM batch
),
rekeyed AS (
    SELECT name,
           CASE WHEN rn > 1 THEN sku || '-dup-' || CAST(rn - 1 AS VARCHAR) ELSE sku END AS sku,
           description
    FROM numbered
),
repaired AS (
    SELECT name, sku, description FROM (
        SELECT *, row_number() OVER (PARTITION BY sku ORDER BY name ASC NULLS LAST, description ASC NULLS LAST) AS rn2
        FROM rekeyed
    ) WHERE rn2 = 1
)
SELECT name, sku, description FROM products p WHERE NOT EXISTS (SELECT 1 FROM repaired r WHERE r.sku = p.sku)
UNION ALL
SELECT name, sku, description FROM repaired
