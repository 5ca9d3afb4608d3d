SELECT table_name, coalesce(newest, watermark_value) AS watermark_value,
       if(newest IS NULL, last_run, TIMESTAMPTZ '2025-07-01 00:00:00+00') AS last_run
FROM etl_watermarks
FULL JOIN (SELECT * FROM @due_changes WHERE rows_due > 0) USING (table_name)
