WITH compared AS (
    SELECT order_id, s.updated_at AS source_updated_at, l.updated_at AS lake_updated_at, concat_ws(
        ',',
        if(s.created_at <> l.created_at, 'created_at', NULL),
        if(s.customer_id <> l.customer_id, 'customer_id', NULL),
        if(s.discount_amount <> l.discount_amount, 'discount_amount', NULL),
        if(s.order_status <> l.order_status, 'order_status', NULL),
        if(s.shipping_address <> l.shipping_address, 'shipping_address', NULL),
        if(s.tax_amount <> l.tax_amount, 'tax_amount', NULL),
        if(s.total_amount <> l.total_amount, 'total_amount', NULL)
    ) AS differing
    FROM src_orders s
    FULL JOIN @silver_orders l USING (order_id)
)
SELECT order_id,
       CASE WHEN lake_updated_at IS NULL THEN 'missing_in_lake'
            WHEN source_updated_at IS NULL THEN 'deleted_at_source'
            WHEN source_updated_at > lake_updated_at THEN 'lake_stale'
            WHEN source_updated_at < lake_updated_at THEN 'lake_ahead'
            WHEN differing <> '' THEN 'silent_change' END AS finding,
       source_updated_at, lake_updated_at,
       if(source_updated_at IS NULL OR lake_updated_at IS NULL, NULL, differing)
           AS differing_columns
FROM compared
WHERE finding IS NOT NULL
