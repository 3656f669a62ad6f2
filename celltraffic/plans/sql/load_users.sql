-- The user table after loading new ids from the operator changes.
WITH inc AS (SELECT DISTINCT id, name, email, quota FROM user_updates WHERE id IS NOT NULL),
single AS (SELECT * FROM inc WHERE id IN (SELECT id FROM inc GROUP BY id HAVING count(*) = 1))
SELECT id, name, email, quota FROM user_metadata
UNION ALL
SELECT * FROM single WHERE id NOT IN (SELECT id FROM user_metadata WHERE id IS NOT NULL)
