SELECT exercise_name, NULLIF(regexp_extract(exercise_name, '^\(([0-9])', 1), '') AS number
FROM (SELECT DISTINCT exercise_name FROM positioning)
