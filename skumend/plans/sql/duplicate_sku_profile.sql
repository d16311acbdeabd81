-- Per repeated SKU: records, distinct names and texts, exact copies.
WITH batch AS (
    SELECT DISTINCT delivery_id, line_no, name, sku, description FROM feed_rows
)
SELECT sku,
       CAST(COUNT(*) AS BIGINT) AS n_records,
       CAST(COUNT(DISTINCT name) + MAX(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_names,
       CAST(COUNT(DISTINCT description) + MAX(CASE WHEN description IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_descriptions,
       CAST(COUNT(*) - COUNT(DISTINCT (COALESCE(name, chr(0)) || chr(1) || COALESCE(description, chr(0)), name IS NULL, description IS NULL)) AS BIGINT) AS exact_copies
FROM batch
GROUP BY sku
HAVING COUNT(*) > 1
