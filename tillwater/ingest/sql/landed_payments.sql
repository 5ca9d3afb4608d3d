SELECT *, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS landed_at FROM src_payments
