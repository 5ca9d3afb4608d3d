WITH rules (table_name, column_name, codes) AS (
    VALUES ('orders', 'order_status', 'PENDING PROCESSING SHIPPED DELIVERED CANCELLED RETURNED'),
           ('payments', 'payment_method', 'CREDIT_CARD DEBIT_CARD PAYPAL BANK_TRANSFER GIFT_CARD'),
           ('payments', 'payment_status', 'PENDING COMPLETED FAILED REFUNDED'),
           ('shipping', 'shipping_status', 'PREPARING IN_TRANSIT OUT_FOR_DELIVERY DELIVERED FAILED')
), counted AS (
    SELECT table_name, column_name, value, count(c.table_name) AS holders,
           NOT list_contains(string_split(codes, ' '), value) AS bad
    FROM rules
    LEFT JOIN @stored_cells c USING (table_name, column_name)
    GROUP BY ALL
)
SELECT table_name, column_name, sum(holders)::BIGINT AS rows_checked,
       coalesce(sum(holders) FILTER (bad), 0)::BIGINT AS violations, violations = 0 AS passed,
       first(value ORDER BY holders DESC, value) FILTER (bad) AS commonest_bad_value
FROM counted
GROUP BY table_name, column_name
