SELECT candidate, rule, row_count, violations, passed,
       bool_and(passed) OVER (PARTITION BY candidate) AS gate_passed
FROM (
    SELECT *, 'key_not_null' AS rule FROM @null_keys
    UNION ALL SELECT *, 'key_unique' FROM @repeated_keys
)
