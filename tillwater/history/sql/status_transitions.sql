WITH versions AS (
    SELECT order_id, updated_at, arg_max(order_status, landed_at) AS status
    FROM bronze_orders
    GROUP BY ALL
), stays AS (
    SELECT *
    FROM versions
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY updated_at)
), moves AS (
    SELECT status AS from_status, lead(status) OVER life AS to_status,
           (epoch_us(lead(updated_at) OVER life) - epoch_us(updated_at)) / 3.6e9 AS hours
    FROM stays
    WINDOW life AS (PARTITION BY order_id ORDER BY updated_at)
)
SELECT from_status, to_status, count(*) AS transitions,
       avg(hours) AS avg_hours, median(hours) AS median_hours, max(hours) AS max_hours
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
