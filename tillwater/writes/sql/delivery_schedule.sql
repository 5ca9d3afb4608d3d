-- The bounds are the first and the last second of the years 1 to 9999.
SELECT * EXCLUDE (due),
       to_timestamp(if(due BETWEEN -62135596800 AND 253402300799, due, NULL)) AS estimated_delivery
FROM (
    SELECT write_id, txn_id, input['carrier'] AS carrier,
           (input['shipped_at'] || '+00')::TIMESTAMPTZ AS shipped_at,
           input['transit_days']::INT AS transit_days,
           epoch(shipped_at) + transit_days::BIGINT * 86400 AS due
    FROM @valid_statements
    WHERE table_name = 'shipping'
)
