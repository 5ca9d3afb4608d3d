SELECT category_id, day, coalesce(units, 0) AS units
FROM (
    SELECT DISTINCT category_id, DATE '2025-06-17' + unnest(range(14))::INT AS day
    FROM @category_demand d
    WHERE d.day < DATE '2025-06-17'
)
LEFT JOIN @category_demand USING (category_id, day)
