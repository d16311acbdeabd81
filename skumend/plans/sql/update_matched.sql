-- Products rows overwritten by the repaired batch where the SKU matches.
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
SELECT CASE WHEN r.sku IS NULL THEN p.name ELSE r.name END AS name,
       p.sku,
       CASE WHEN r.sku IS NULL THEN p.description ELSE r.description END AS description
FROM products p LEFT JOIN repaired r ON p.sku = r.sku
