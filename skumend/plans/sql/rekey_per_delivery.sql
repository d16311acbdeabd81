-- Repeated SKUs renamed within each delivery.
WITH records AS (
    SELECT DISTINCT delivery_id, line_no, name, sku, description FROM feed_rows
),
numbered AS (
    SELECT delivery_id, name, sku, description,
           row_number() OVER (PARTITION BY delivery_id, sku ORDER BY name ASC NULLS LAST, description ASC NULLS LAST) AS rn
    FROM records
)
SELECT delivery_id, name,
       CASE WHEN rn > 1 THEN sku || '-dup-' || CAST(rn - 1 AS VARCHAR) ELSE sku END AS sku,
       description
FROM numbered
