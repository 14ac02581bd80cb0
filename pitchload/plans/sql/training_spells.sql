WITH days AS (SELECT DISTINCT player_id, session_date AS d FROM ({{kept_wearable}})),
starts AS (SELECT * FROM days a WHERE NOT EXISTS (
  SELECT 1 FROM days b WHERE b.player_id = a.player_id AND b.d < a.d AND a.d - b.d <= 8)),
spells AS (SELECT d.player_id, d.d, max(s.d) AS spell_start FROM days d JOIN starts s ON s.player_id = d.player_id AND s.d <= d.d GROUP BY ALL)
SELECT player_id, spell_start, max(d) AS spell_end, count(*) AS session_days,
       spell_start - (SELECT max(b.d) FROM days b WHERE b.player_id = spells.player_id AND b.d < spell_start) - 1 AS days_away_before
FROM spells GROUP BY player_id, spell_start
