-- Every chat record prefixed with 'Do it '; a null value reads 'null'.
SELECT DISTINCT "partition", "offset", 'Do it ' || coalesce(value, 'null') AS value
FROM chat_records
WHERE topic = 'chat.lines'
