-- Requests whose description matches the topic, case-insensitively.
SELECT id AS request_id, description FROM requests WHERE regexp_matches(description, '(?i)дрон|DRONE')
