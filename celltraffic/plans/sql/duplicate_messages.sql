-- Message values delivered more than once.
SELECT try(decode(value)) AS raw, count(DISTINCT ("partition", "offset")) AS positions, count(*) AS rows
FROM device_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) >= 2
