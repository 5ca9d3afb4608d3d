SELECT lower(trim(carrier, ' ')) AS carrier,
       date_trunc('month', timezone('UTC', shipped_at))::DATE AS ship_month, count(*) AS shipments,
       count(*) FILTER (shipping_status = 'FAILED') AS failed,
       count(*) FILTER (delivered_at >= shipped_at) AS timed,
       avg((epoch_us(delivered_at) - epoch_us(shipped_at)) / 3.6e9)
           FILTER (delivered_at >= shipped_at) AS avg_transit_hours,
       avg((delivered_at <= estimated_delivery)::INT)
           FILTER (delivered_at >= shipped_at) AS on_time_rate
FROM src_shipping
WHERE shipped_at IS NOT NULL
GROUP BY ALL
