-- Hourly bytes of devices joined through shared e-mails, over chains of any length.
WITH RECURSIVE people AS (
  SELECT id, email FROM user_metadata WHERE id IS NOT NULL UNION SELECT id, email FROM user_updates WHERE id IS NOT NULL
), links AS (
  SELECT DISTINCT id, translate(trim(email), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email FROM people WHERE trim(email) <> ''
), pairs AS (SELECT DISTINCT a.id, b.id AS other FROM links a JOIN links b ON a.email = b.email
), reached(id, other) AS (
  SELECT DISTINCT id, id FROM people UNION SELECT r.id, p.other FROM reached r JOIN pairs p ON r.other = p.id
), households AS (SELECT id, min(other) AS household FROM reached GROUP BY id)
SELECT household, date_trunc('hour', timezone('UTC', "timestamp")) AS date, CAST(sum(bytes) AS BIGINT) AS sum_bytes, count(DISTINCT id) AS devices
FROM usage_archive JOIN households USING (id) WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
