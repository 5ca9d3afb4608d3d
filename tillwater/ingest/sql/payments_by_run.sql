WITH due AS (
    SELECT payment_id, order_id, payment_status, amount, updated_at,
           max(updated_at) OVER () AS final_cursor
    FROM src_payments
    WHERE updated_at >= (SELECT position FROM @cursors WHERE table_name = 'payments')
)
SELECT 1 AS run_number, * FROM due
UNION ALL SELECT 2, * FROM due WHERE updated_at = final_cursor
