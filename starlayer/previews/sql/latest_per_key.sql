SELECT * EXCLUDE (is_delta) FROM (SELECT raw.* FROM winning_records) WHERE NOT is_delta
