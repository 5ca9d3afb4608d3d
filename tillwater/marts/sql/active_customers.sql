WITH activity AS (
    SELECT DISTINCT timezone('UTC', created_at)::DATE AS day, customer_id FROM bronze_orders
)
SELECT activity_date,
       count(DISTINCT customer_id) FILTER (day = activity_date) AS active_1d,
       count(DISTINCT customer_id) FILTER (day > activity_date - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_30d
FROM (SELECT DISTINCT day AS activity_date FROM activity)
JOIN activity ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
