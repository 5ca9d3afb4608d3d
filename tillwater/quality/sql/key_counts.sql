WITH counts AS (
    SELECT 'silver' AS candidate, list(order_id) AS ids FROM @silver_orders
    UNION ALL SELECT 'bronze', list(order_id) FROM bronze_orders
    UNION ALL
    SELECT 'updates', list(order_id) FROM write_requests
    WHERE table_name = 'orders' AND verb = 'UPDATE'
)
SELECT candidate, coalesce(len(ids), 0) AS row_count,
       coalesce(len(ids) - list_count(ids), 0) AS null_keys,
       coalesce(list_unique(ids)::BIGINT + (null_keys > 0)::INT, 0) AS distinct_keys
FROM counts
