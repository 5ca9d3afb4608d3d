WITH source AS (
    SELECT 'payments' AS table_name, payment_id AS row_id, payment_date AS changed_at
    FROM src_payments
    UNION ALL SELECT 'shipping', shipping_id, delivered_at FROM src_shipping
    UNION ALL SELECT 'suppliers', supplier_id, updated_at FROM src_suppliers
    UNION ALL SELECT 'write_requests', write_id, issued_at FROM write_requests
), due AS (
    SELECT table_name, row_id, changed_at, count(*) AS copies,
           max(changed_at) OVER (PARTITION BY table_name) AS final_cursor
    FROM source
    LEFT JOIN etl_watermarks USING (table_name)
    WHERE changed_at >= coalesce(watermark_value, TIMESTAMPTZ '1970-01-01 00:00:00+00')
    GROUP BY table_name, row_id, changed_at
)
SELECT table_name, 1 AS run_number, row_id, changed_at, copies, final_cursor FROM due
UNION ALL
SELECT table_name, 2, row_id, changed_at, copies, final_cursor
FROM due
WHERE changed_at = final_cursor
