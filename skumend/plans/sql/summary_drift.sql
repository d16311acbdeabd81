-- Stored versus live count per buyer.
WITH live AS (SELECT name, COUNT(*) AS live_count FROM products GROUP BY name),
stored AS (
    SELECT name, COUNT(*) AS stored_rows, SUM(no_of_products) AS stored_count FROM product_counts GROUP BY name
),
joined AS (
    SELECT COALESCE(s.name, l.name) AS name,
           CAST(COALESCE(s.stored_rows, 0) AS BIGINT) AS stored_rows,
           CAST(s.stored_count AS BIGINT) AS stored_count,
           CAST(COALESCE(l.live_count, 0) AS BIGINT) AS live_count
    FROM stored s FULL OUTER JOIN live l ON s.name IS NOT DISTINCT FROM l.name
)
SELECT name, stored_rows, stored_count, live_count,
       CASE WHEN stored_rows = 0 THEN 'missing'
            WHEN live_count = 0 THEN 'stale'
            WHEN stored_rows = 1 AND stored_count = live_count THEN 'ok'
            ELSE 'wrong' END AS status
FROM joined
