-- Per buyer: records, files, first and last export time of those files.
WITH records AS (SELECT DISTINCT delivery_id, line_no, name FROM feed_rows)
SELECT r.name, CAST(COUNT(*) AS BIGINT) AS records, CAST(COUNT(DISTINCT r.delivery_id) AS BIGINT) AS deliveries,
       MIN(d.exported_at) AS first_exported_at, MAX(d.exported_at) AS last_exported_at
FROM records r LEFT JOIN feed_deliveries d ON d.delivery_id = r.delivery_id
GROUP BY r.name
