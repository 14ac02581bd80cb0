CASE WHEN regexp_full_match({t}, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') THEN CAST(session_date AS TIMESTAMP) + to_seconds(3600 * CAST(split_part({t}, ':', 1) AS INT) + 60 * CAST(split_part({t}, ':', 2) AS INT) + coalesce(TRY_CAST(split_part({t}, ':', 3) AS INT), 0)) END
