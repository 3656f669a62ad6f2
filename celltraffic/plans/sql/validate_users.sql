-- User rows that cannot be used, with the first failing reason.
WITH v AS (SELECT id, count(DISTINCT (name, email, quota)) AS versions FROM user_metadata WHERE id IS NOT NULL GROUP BY id),
r AS (
  SELECT m.id, m.name, m.email, m.quota,
         CASE WHEN m.id IS NULL THEN 'missing_id' WHEN v.versions >= 2 THEN 'conflicting_id'
              WHEN m.quota IS NULL THEN 'missing_quota' WHEN m.email IS NULL THEN 'missing_email' END AS reason
  FROM user_metadata m LEFT JOIN v ON m.id = v.id)
SELECT * FROM r WHERE reason IS NOT NULL
