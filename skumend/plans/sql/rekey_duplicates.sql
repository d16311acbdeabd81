-- The staged batch with the n-th record of a SKU renamed SKU-dup-(n-1).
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
)
SELECT name, sku, description FROM rekeyed
