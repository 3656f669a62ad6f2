-- Every version of each user row with its validity interval.
WITH versions AS (
  SELECT id, any_value(name) AS name, any_value(email) AS email, any_value(quota) AS quota, NULL::TIMESTAMP AS valid_from
  FROM (SELECT DISTINCT id, name, email, quota FROM user_metadata WHERE id IS NOT NULL)
  GROUP BY id HAVING count(*) = 1
  UNION ALL
  SELECT id, any_value(name), any_value(email), any_value(quota), valid_from
  FROM (SELECT DISTINCT id, name, email, quota, timezone('UTC', changed_at) AS valid_from
        FROM user_updates WHERE id IS NOT NULL AND changed_at IS NOT NULL)
  GROUP BY id, valid_from HAVING count(*) = 1
), history AS (
  SELECT id, name, email, quota, valid_from,
         lead(valid_from) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
  FROM versions WINDOW w AS (PARTITION BY id ORDER BY valid_from ASC NULLS FIRST)
)
SELECT * FROM history
