WITH rules AS (
    SELECT DISTINCT table_name, column_name, high AS max_length
    FROM @declared_inputs
    WHERE type = 'text' AND high IS NOT NULL
    UNION ALL SELECT 'categories', 'name', 100
)
SELECT table_name, column_name, count(c.table_name) AS rows_checked,
       count(*) FILTER (length(value) > max_length) AS violations, violations = 0 AS passed
FROM rules
LEFT JOIN @stored_cells c USING (table_name, column_name)
GROUP BY table_name, column_name
