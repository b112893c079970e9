-- Every chat record with ' TEST' appended; a null value reads 'null'.
SELECT DISTINCT "partition", "offset", key, coalesce(value, 'null') || ' TEST' AS value
FROM chat_records
WHERE topic = 'chat.lines'
