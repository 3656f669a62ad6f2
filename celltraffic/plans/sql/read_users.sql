-- The user table as stored.
SELECT id, name, email, quota FROM user_metadata
