-- Every key of the merge classed inserted, changed, unchanged or untouched.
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
SELECT COALESCE(p.sku, r.sku) AS sku,
       CASE WHEN p.sku IS NULL THEN 'inserted'
            WHEN r.sku IS NULL THEN 'untouched'
            WHEN p.name IS NOT DISTINCT FROM r.name AND p.description IS NOT DISTINCT FROM r.description THEN 'unchanged'
            ELSE 'changed' END AS change
FROM products p FULL OUTER JOIN repaired r ON p.sku = r.sku
