SELECT *,
       CASE WHEN order_status IN ('CANCELLED', 'RETURNED') THEN 'refund_owed'
            WHEN completed_payments = 0 THEN 'unpaid'
            WHEN paid < due THEN 'underpaid'
            ELSE 'overpaid' END AS finding
FROM (
    SELECT o.order_id, order_status,
           if(order_status IN ('CANCELLED', 'RETURNED'), 0, total_amount)::DECIMAL(12, 2) AS due,
           coalesce(sum(amount), 0)::DECIMAL(22, 2) AS paid,
           count(payment_id) AS completed_payments
    FROM src_orders o
    LEFT JOIN src_payments p ON p.order_id = o.order_id AND payment_status = 'COMPLETED'
    GROUP BY ALL
)
WHERE paid <> due
