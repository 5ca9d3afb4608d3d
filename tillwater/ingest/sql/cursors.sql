SELECT table_name, coalesce(watermark_value, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS position
FROM (
    VALUES ('customers'), ('products'), ('orders'), ('order_items'),
           ('payments'), ('shipping'), ('inventory'), ('reviews')
) extracted (table_name)
LEFT JOIN etl_watermarks USING (table_name)
