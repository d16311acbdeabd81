-- Declared versus received records per delivered file.
WITH staged AS (SELECT delivery_id, COUNT(DISTINCT line_no) AS n FROM feed_rows GROUP BY delivery_id),
pending AS (SELECT delivery_id, COUNT(DISTINCT record_no) AS n FROM feed_text WHERE record_no >= 1 GROUP BY delivery_id),
joined AS (
    SELECT d.delivery_id, d.status, d.declared_rows,
           CAST(COALESCE(CASE WHEN d.status = 'staged' THEN s.n ELSE p.n END, 0) AS BIGINT) AS received
    FROM feed_deliveries d
    LEFT JOIN staged s ON s.delivery_id = d.delivery_id
    LEFT JOIN pending p ON p.delivery_id = d.delivery_id
)
SELECT delivery_id, status, CAST(declared_rows AS INTEGER) AS declared_rows, received,
       CASE WHEN declared_rows IS NULL THEN 'undeclared'
            WHEN declared_rows = received THEN 'ok'
            WHEN received < declared_rows THEN 'short'
            ELSE 'long' END AS verdict
FROM joined
