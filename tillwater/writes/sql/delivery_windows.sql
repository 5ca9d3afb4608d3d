-- The bounds are the first and the last second of the years 1 to 9999.
SELECT write_id,
       to_timestamp(if(opens BETWEEN -62135596800 AND 253402300799, opens, NULL)) AS earliest_at,
       to_timestamp(if(closes BETWEEN -62135596800 AND 253402300799, closes, NULL)) AS latest_at
FROM (
    SELECT write_id, epoch(shipped_at) + (transit_days::BIGINT * 24 - 6) * 3600 AS opens,
           opens + 12 * 3600 AS closes
    FROM @delivery_schedule
)
