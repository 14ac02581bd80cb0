SELECT source_name, source_part,
       CASE WHEN contains(source_name, 'Club') THEN source_part
            WHEN contains(source_name, 'w-up') THEN 'W-up'
            WHEN contains(source_name, 'extra') THEN 'Extra'
            WHEN ends_with(source_name, 'individueel') THEN 'Individueel'
            WHEN contains(source_name, 'rehab') THEN 'Individueel'
            WHEN contains(source_name, ') ') THEN ltrim(substring(source_name, strpos(source_name, ')') + 1), ' ')
            ELSE source_name END AS exercise_name
FROM (SELECT DISTINCT exercise_name AS source_name, exercise_part AS source_part FROM positioning)
