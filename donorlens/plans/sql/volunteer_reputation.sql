-- Mean non-null reputation and feedback rows per volunteer.
SELECT volunteer_id, avg(reputation_score) AS avg_reputation, CAST(count(*) AS BIGINT) AS feedback_count FROM feedback GROUP BY volunteer_id
