CASE {t}.team_id WHEN 1 THEN c.team_1_days_before WHEN 2 THEN c.team_2_days_before WHEN 3 THEN c.team_3_days_before WHEN 5 THEN c.team_5_days_before END AS days_before_match,
       CASE {t}.team_id WHEN 1 THEN c.team_1_days_after WHEN 2 THEN c.team_2_days_after WHEN 3 THEN c.team_3_days_after WHEN 5 THEN c.team_5_days_after END AS days_after_match
