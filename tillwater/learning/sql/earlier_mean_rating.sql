SELECT avg(rating) AS mean_rating
FROM @written_reviews
WHERE created_at < TIMESTAMPTZ '2025-05-01 00:00:00+00'
