SELECT candidate, row_count, row_count - distinct_keys AS violations, violations = 0 AS passed
FROM @key_counts
