SELECT table_name, coalesce(newest, s.watermark_value) AS watermark_value,
       if(newest IS NULL, last_run, TIMESTAMPTZ '2025-07-01 06:00:00+00') AS last_run,
       s.watermark_value AS previous_value
FROM etl_watermarks s
FULL JOIN (SELECT table_name, max(updated_at) AS newest FROM @landed_changes GROUP BY ALL)
    USING (table_name)
