-- Per hour, the ten words whose count rose most against the hour before.
WITH r AS (
    SELECT DISTINCT "partition", "offset", value, epoch_us("timestamp") // 3600000000 AS hour
    FROM chat_records
    WHERE topic = 'chat.lines'
),
w AS (
    SELECT hour, word, count(*)::BIGINT AS count
    FROM (SELECT hour, unnest(string_split(lower(value), ' ')) AS word FROM r)
    WHERE word <> ''
    GROUP BY ALL
),
s AS (
    SELECT a.*, coalesce(b.count, 0) AS previous_count,
           (a.count - previous_count) ** 2 / (previous_count + 1) AS score
    FROM w AS a LEFT JOIN w AS b ON b.word = a.word AND b.hour = a.hour - 1
)
SELECT make_timestamp(hour * 3600000000) AS hour_start,
       row_number() OVER (PARTITION BY hour ORDER BY score DESC, count DESC, word) AS place,
       word, count, previous_count, score
FROM s
WHERE count > previous_count
QUALIFY place <= 10
