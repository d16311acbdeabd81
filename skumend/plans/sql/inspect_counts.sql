-- Products rows, surplus duplicate keys in products, stored summary rows.
SELECT
    (SELECT CAST(COUNT(*) AS BIGINT) FROM products) AS product_rows,
    (SELECT CAST(COALESCE(SUM(n) - COUNT(*), 0) AS BIGINT) FROM (SELECT sku, COUNT(*) AS n FROM products GROUP BY sku)) AS duplicate_keys,
    (SELECT CAST(COUNT(*) AS BIGINT) FROM product_counts) AS summary_rows
