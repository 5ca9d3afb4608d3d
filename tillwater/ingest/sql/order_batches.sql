-- A new batch lands at the run time, or just after the last batch if that is later.
SELECT * FROM bronze_orders
UNION ALL
SELECT * EXCLUDE (landed_at, batch_label, new_cursor),
       greatest(landed_at, (SELECT max(landed_at) + INTERVAL 1 MICROSECOND FROM bronze_orders))
FROM @extracted_orders
