-- SKUs of the feed that products lacks, with the delivery that first brought them.
WITH records AS (SELECT DISTINCT delivery_id, line_no, sku FROM feed_rows),
fresh AS (SELECT * FROM records r WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.sku = r.sku)),
dated AS (
    SELECT f.sku, f.delivery_id, d.delivered_at,
           row_number() OVER (PARTITION BY f.sku ORDER BY d.delivered_at ASC NULLS LAST, f.delivery_id ASC) AS pos,
           COUNT(*) OVER (PARTITION BY f.sku) AS n
    FROM fresh f LEFT JOIN feed_deliveries d ON d.delivery_id = f.delivery_id
)
SELECT sku, delivery_id AS first_delivery_id, delivered_at AS first_delivered_at, CAST(n AS BIGINT) AS records
FROM dated WHERE pos = 1
