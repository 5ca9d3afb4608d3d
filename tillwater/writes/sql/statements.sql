-- One row per statement, with its validity and a map of its inputs after defaults.
SELECT r.* EXCLUDE (params), coalesce(valid, false) AS valid, input
FROM (SELECT DISTINCT * FROM write_requests) r
LEFT JOIN (
    SELECT write_id, bool_and(valid) AS valid,
           map_from_entries(list((column_name, value))) AS input
    FROM @statement_inputs
    GROUP BY write_id
) USING (write_id)
