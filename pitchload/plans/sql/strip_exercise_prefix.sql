SELECT exercise_name,
       CASE WHEN contains(exercise_name, ') ') THEN ltrim(substring(exercise_name, strpos(exercise_name, ')') + 1), ' ')
            ELSE exercise_name END AS stripped
FROM (SELECT DISTINCT exercise_name FROM positioning)
