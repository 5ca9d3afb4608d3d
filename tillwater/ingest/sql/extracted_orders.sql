SELECT *, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS landed_at,
       'orders_20250701_000000' AS batch_label, max(updated_at) OVER () AS new_cursor
FROM src_orders
WHERE updated_at >= (SELECT position FROM @cursors WHERE table_name = 'orders')
