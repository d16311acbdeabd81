-- SKUs that are NULL or held by more than one staged record.
WITH batch AS (
    SELECT DISTINCT delivery_id, line_no, name, sku, description FROM feed_rows
)
SELECT sku, CAST(COUNT(*) AS BIGINT) AS n FROM batch GROUP BY sku HAVING sku IS NULL OR COUNT(*) > 1
