-- Per base of suffixed keys in products: variants, largest suffix, whether the base exists.
WITH suffixed AS (
    SELECT regexp_extract(sku, '^(.*)-dup-([0-9]{1,18})$', 1) AS base_sku,
           CAST(regexp_extract(sku, '^(.*)-dup-([0-9]{1,18})$', 2) AS BIGINT) AS suffix
    FROM products
    WHERE regexp_matches(sku, '^(.*)-dup-([0-9]{1,18})$', 's')
)
SELECT base_sku, CAST(COUNT(*) AS BIGINT) AS variants, MAX(suffix) AS max_suffix,
       EXISTS (SELECT 1 FROM products p WHERE p.sku = f.base_sku) AS base_present
FROM suffixed f
GROUP BY base_sku
