WITH dated AS (SELECT *, timezone('UTC', updated_at)::DATE AS changed_on FROM bronze_orders)
SELECT status_date, order_status, count(*) AS order_count,
       sum(total_amount)::DECIMAL(22, 2) AS total_amount
FROM (
    SELECT *, lead(changed_on) OVER (PARTITION BY order_id ORDER BY updated_at, landed_at) AS ends
    FROM dated
)
JOIN (SELECT DISTINCT changed_on AS status_date FROM dated)
    ON status_date >= changed_on AND status_date < coalesce(ends, 'infinity')
GROUP BY ALL
