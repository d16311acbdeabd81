-- Per delivery: records, distinct SKUs, surplus repeats and re-staged rows.
WITH records AS (SELECT DISTINCT delivery_id, line_no, name, sku, description FROM feed_rows),
raw AS (SELECT delivery_id, COUNT(*) AS n_rows FROM feed_rows GROUP BY delivery_id),
per AS (
    SELECT delivery_id, COUNT(*) AS n_records,
           COUNT(DISTINCT sku) + MAX(CASE WHEN sku IS NULL THEN 1 ELSE 0 END) AS distinct_skus
    FROM records GROUP BY delivery_id
)
SELECT per.delivery_id, CAST(n_records AS BIGINT) AS n_records, CAST(distinct_skus AS BIGINT) AS distinct_skus,
       CAST(n_records - distinct_skus AS BIGINT) AS surplus, CAST(n_rows - n_records AS BIGINT) AS restaged
FROM per JOIN raw ON per.delivery_id = raw.delivery_id
