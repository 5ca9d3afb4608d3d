SELECT o.* REPLACE (coalesce(new_status, order_status) AS order_status,
                    coalesce(stamp, updated_at) AS updated_at),
       coalesce(updates, 0) AS updates_applied
FROM src_orders o
LEFT JOIN (
    SELECT order_id, arg_max(input['order_status'], write_id) AS new_status,
           arg_max(issued_at, write_id) AS stamp, count(*) AS updates
    FROM @valid_statements
    WHERE verb = 'UPDATE'
    GROUP BY order_id
) USING (order_id)
