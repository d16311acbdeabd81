-- Staged records minus distinct SKU values (NULL as one value).
WITH batch AS (
    SELECT DISTINCT delivery_id, line_no, name, sku, description FROM feed_rows
)
SELECT CAST(COALESCE(SUM(n) - COUNT(*), 0) AS BIGINT) AS duplicates
FROM (SELECT sku, COUNT(*) AS n FROM batch GROUP BY sku)
