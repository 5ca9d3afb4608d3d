SELECT shipping_id, delivered_at > estimated_delivery AS late
FROM src_shipping
WHERE late IS NOT NULL AND shipped_at >= TIMESTAMPTZ '2025-05-01 00:00:00+00'
