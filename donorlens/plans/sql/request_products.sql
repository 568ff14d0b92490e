-- The first single-quoted span of each description, else the unknown label.
SELECT id AS request_id, coalesce(nullif(regexp_extract(description, '''([^'']+)''', 1), ''), 'Невідомо') AS product FROM requests
