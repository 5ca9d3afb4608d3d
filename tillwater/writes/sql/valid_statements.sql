-- A row inserted by a statement gets the greatest stored id plus the statement's place.
SELECT *, write_id - (SELECT min(write_id) FROM write_requests) + 1 AS place
FROM @statements
WHERE valid
