SELECT * FROM external_load
