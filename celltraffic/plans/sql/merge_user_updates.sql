-- The user table after applying each id's latest change.
WITH c AS (SELECT DISTINCT id, name, email, quota, changed_at FROM user_updates WHERE id IS NOT NULL AND changed_at IS NOT NULL),
latest AS (SELECT * FROM c WHERE changed_at = (SELECT max(changed_at) FROM c c2 WHERE c2.id = c.id)),
win AS (SELECT id, name, email, quota FROM latest WHERE id IN (SELECT id FROM latest GROUP BY id HAVING count(*) = 1)),
base AS (SELECT DISTINCT id, name, email, quota FROM user_metadata)
SELECT * FROM base WHERE id IS NULL OR id NOT IN (SELECT id FROM win)
UNION ALL SELECT * FROM win
