-- User ids never seen in the archive.
SELECT DISTINCT id FROM user_metadata WHERE id IS NOT NULL
  AND id NOT IN (SELECT id FROM usage_archive WHERE id IS NOT NULL)
