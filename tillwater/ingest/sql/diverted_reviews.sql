SELECT r.*, position AS cursor_after_failure
FROM src_reviews r
JOIN @cursors ON table_name = 'reviews' AND updated_at >= position
