-- Surplus keys before and after renaming, and the sizes of the written tables.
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
),
merged AS (
    SELECT name, sku, description FROM products p WHERE NOT EXISTS (SELECT 1 FROM repaired r WHERE r.sku = p.sku)
    UNION ALL
    SELECT name, sku, description FROM repaired
),
fresh AS (SELECT name, COUNT(*) AS no_of_products FROM merged GROUP BY name),
summary AS (
    SELECT name FROM product_counts s WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.name IS NOT DISTINCT FROM s.name)
    UNION ALL
    SELECT name FROM fresh
)
SELECT
    (SELECT CAST(COALESCE(SUM(n) - COUNT(*), 0) AS BIGINT) FROM (SELECT sku, COUNT(*) AS n FROM batch GROUP BY sku)) AS duplicates_before,
    (SELECT CAST(COALESCE(SUM(n) - COUNT(*), 0) AS BIGINT) FROM (SELECT sku, COUNT(*) AS n FROM rekeyed GROUP BY sku)) AS duplicates_after,
    (SELECT CAST(COUNT(*) AS BIGINT) FROM merged) AS product_rows,
    (SELECT CAST(COUNT(*) AS BIGINT) FROM summary) AS summary_rows
