-- Products after replaying every staged delivery as one run, in arrival order.
WITH records AS (SELECT DISTINCT delivery_id, line_no, name, sku, description FROM feed_rows),
runs AS (SELECT delivery_id, delivered_at FROM feed_deliveries WHERE status = 'staged'),
numbered AS (
    SELECT r.delivery_id, r.name, r.sku, r.description,
           row_number() OVER (PARTITION BY r.delivery_id, r.sku ORDER BY r.name ASC NULLS LAST, r.description ASC NULLS LAST) AS rn
    FROM records r WHERE r.delivery_id IN (SELECT delivery_id FROM runs)
),
rekeyed AS (
    SELECT delivery_id, name, description,
           CASE WHEN rn > 1 THEN sku || '-dup-' || CAST(rn - 1 AS VARCHAR) ELSE sku END AS sku
    FROM numbered
),
written AS (
    SELECT delivery_id, name, sku, description FROM (
        SELECT *, row_number() OVER (PARTITION BY delivery_id, sku ORDER BY name ASC NULLS LAST, description ASC NULLS LAST) AS rn2
        FROM rekeyed
    ) WHERE rn2 = 1
),
winners AS (
    SELECT name, sku, description, delivery_id, delivered_at FROM (
        SELECT w.*, u.delivered_at,
               row_number() OVER (PARTITION BY w.sku ORDER BY u.delivered_at DESC, w.delivery_id DESC) AS last
        FROM written w JOIN runs u ON u.delivery_id = w.delivery_id
    ) WHERE last = 1
),
final AS (
    SELECT name, sku, description FROM products p WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.sku = p.sku)
    UNION ALL
    SELECT name, sku, description FROM winners
)
SELECT name, sku, description FROM final
