SELECT table_name, landed_at, batch_label, count(*) AS row_count,
       count(DISTINCT id) AS distinct_ids,
       min(updated_at) AS min_updated_at, max(updated_at) AS max_updated_at,
       count(*) FILTER (replayed) AS replayed_rows, count(*) FILTER (late) AS late_rows
FROM (
    SELECT *,
           landed_at > min(landed_at) OVER (PARTITION BY table_name, id, updated_at) AS replayed,
           updated_at < max(updated_at) OVER (
               PARTITION BY table_name ORDER BY epoch_us(landed_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late
    FROM @landed_changes
)
JOIN @batch_labels USING (table_name, landed_at)
GROUP BY ALL
