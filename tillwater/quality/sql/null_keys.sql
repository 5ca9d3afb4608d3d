SELECT candidate, row_count, null_keys AS violations, violations = 0 AS passed FROM @key_counts
