-- The staged feed as one batch shaped like products.
SELECT name, sku, description FROM (SELECT DISTINCT delivery_id, line_no, name, sku, description FROM feed_rows)
