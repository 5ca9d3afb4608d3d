SELECT * EXCLUDE (landed_at), max(landed_at) AS landed_at, min(landed_at) AS first_landed_at,
       count(*) AS copies
FROM bronze_order_items
GROUP BY ALL
