SELECT player_id, initial || '. ' || last_name AS display_name FROM players
