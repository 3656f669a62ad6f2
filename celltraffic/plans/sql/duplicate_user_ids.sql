-- Ids present more than once, with the number of distinct versions.
SELECT id, count(*) AS rows, count(DISTINCT (name, email, quota)) AS versions
FROM user_metadata WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
