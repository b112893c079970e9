-- Bursts of messages per room; a pause of more than ten minutes ends one.
WITH messages AS (
  SELECT DISTINCT key, partition, "offset", timestamp FROM chat_records WHERE topic = 'chat.lines' AND key IS NOT NULL
),
marked AS (
  SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY key ORDER BY timestamp) > INTERVAL 10 MINUTE, true) AS first
  FROM messages
),
numbered AS (
  SELECT *, count(*) FILTER (first) OVER (PARTITION BY key ORDER BY timestamp) AS nth FROM marked
)
SELECT key, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS messages
FROM numbered GROUP BY key, nth
