CASE WHEN session_kind = 'Match' THEN 'WD' WHEN session_kind = 'Test match' THEN 'OEF'
     WHEN contains(remark, 'RH') AND contains(exercise_name, 'individueel') THEN 'RH'
     WHEN contains(remark, 'IT') AND contains(exercise_name, 'individueel') THEN 'IT'
     WHEN contains(exercise_name, 'rehab') THEN 'RH' ELSE 'TR' END
