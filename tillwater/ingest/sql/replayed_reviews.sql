SELECT *, max(updated_at) OVER () AS cursor_after_replay FROM @diverted_reviews
