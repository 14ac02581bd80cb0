SELECT CAST(ordinal_position AS BIGINT) AS ordinal, column_name AS header,
       trim(regexp_replace(replace(replace(replace(replace(replace(replace(column_name, ' - ', '_B_'), '>', 'BT'), '.', '_DOT_'), '%', ''), '/', '_'), ' ', '_'), '_+', '_', 'g'), '_') AS plain_name
FROM information_schema.columns
WHERE table_name = 'external_load'
