-- Products with every record of every file added under a free SKU; files sent again are left out.
WITH staged AS (
    SELECT delivery_id, delivered_at FROM feed_deliveries WHERE status = 'staged'
),
records AS (
    SELECT DISTINCT delivery_id, line_no, name, sku, description FROM feed_rows
),
contents AS (
    SELECT delivery_id,
           list({'line': line_no, 'name': name, 'sku': sku, 'description': description} ORDER BY line_no) AS content
    FROM records GROUP BY delivery_id
),
kept AS (
    SELECT delivery_id, delivered_at FROM staged JOIN contents USING (delivery_id)
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY delivered_at, delivery_id) = 1
),
batch AS (
    SELECT * FROM records JOIN kept USING (delivery_id)
),
numbers AS (
    SELECT regexp_extract(sku, '(?s)^(.*)-dup-([0-9]{1,18})$', 1) AS sku,
           max(CAST(regexp_extract(sku, '(?s)^(.*)-dup-([0-9]{1,18})$', 2) AS BIGINT)) AS last
    FROM (SELECT sku FROM products UNION SELECT sku FROM batch)
    WHERE regexp_matches(sku, '(?s)^.*-dup-[0-9]{1,18}$')
    GROUP BY 1
),
numbered AS (
    SELECT name, sku, description, sku IN (SELECT sku FROM products) AS held,
           row_number() OVER (PARTITION BY sku ORDER BY delivered_at, delivery_id, line_no) AS rn
    FROM batch
)
SELECT name, sku, description FROM products
UNION ALL
SELECT name,
       CASE WHEN rn = 1 AND NOT held THEN sku
            ELSE sku || '-dup-' || CAST(coalesce(last, 0) + rn - CASE WHEN held THEN 0 ELSE 1 END AS VARCHAR) END,
       description
FROM numbered LEFT JOIN numbers USING (sku)
