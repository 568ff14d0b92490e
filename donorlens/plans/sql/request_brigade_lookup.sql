-- Each request's brigade: its own, else the requesting person's.
WITH look AS (
  SELECT r.id AS request_id, r.military_personnel_id, coalesce(r.brigade_id, p.brigade_id) AS brigade_id, b.name AS brigade_name, r.amount
  FROM requests r
  LEFT JOIN personnel p ON p.id = r.military_personnel_id
  LEFT JOIN brigades b ON b.id = coalesce(r.brigade_id, p.brigade_id)
)
SELECT request_id, military_personnel_id, brigade_id, brigade_name FROM look
