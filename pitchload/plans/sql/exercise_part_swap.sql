SELECT exercise_name, exercise_part,
       CASE WHEN contains(exercise_name, 'Club') THEN exercise_name ELSE exercise_part END AS part
FROM (SELECT DISTINCT exercise_name, exercise_part FROM positioning)
