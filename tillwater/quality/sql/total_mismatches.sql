SELECT *
FROM (
    SELECT order_id, coalesce(t.item_count, 0) AS item_count, total_amount,
           coalesce(t.items_total, 0) AS items_total, tax_amount,
           round((total_amount - discount_amount) * 0.08, 2)::DECIMAL(12, 2) AS expected_tax,
           total_amount = coalesce(t.items_total, 0) AS total_matches,
           tax_amount = expected_tax AS tax_matches
    FROM @silver_orders
    LEFT JOIN @order_totals t USING (order_id)
)
WHERE NOT (total_matches AND tax_matches)
