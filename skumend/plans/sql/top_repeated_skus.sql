-- The 20 SKUs with the most staged records and their share of the batch.
WITH batch AS (
    SELECT DISTINCT delivery_id, line_no, name, sku, description FROM feed_rows
),
counts AS (SELECT sku, COUNT(*) AS n FROM batch GROUP BY sku)
SELECT sku, CAST(n AS BIGINT) AS n_records, CAST(n AS DOUBLE) / (SELECT COUNT(*) FROM batch) AS share
FROM counts
ORDER BY n DESC, sku ASC NULLS LAST
LIMIT 20
