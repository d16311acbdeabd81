-- The first staged record of each SKU.
WITH batch AS (
    SELECT DISTINCT delivery_id, line_no, name, sku, description FROM feed_rows
),
numbered AS (
    SELECT name, sku, description,
           row_number() OVER (PARTITION BY sku ORDER BY name ASC NULLS LAST, description ASC NULLS LAST) AS rn
    FROM batch
)
SELECT name, sku, description FROM numbered WHERE rn = 1
