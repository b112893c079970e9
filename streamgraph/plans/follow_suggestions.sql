-- Per user, the ten ids followed by most of those that the user follows.
WITH ln AS (
    SELECT value FROM follow_lines WHERE value <> '' AND NOT starts_with(value, '#')
),
fld AS (
    SELECT CASE WHEN rtrim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(rtrim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                           '[ \t\n\x0B\f\r]+') END AS f
    FROM ln
),
edges AS (
    SELECT src, dst FROM (
        SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS src,
               CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS dst
        FROM fld)
    WHERE src IS NOT NULL AND dst IS NOT NULL
),
follows AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
counts AS (
    SELECT f.src AS user_id, g.dst AS suggested_id, count(*) AS via
    FROM follows f JOIN follows g ON f.dst = g.src
    WHERE f.src <> g.dst AND NOT EXISTS (SELECT 1 FROM follows k WHERE k.src = f.src AND k.dst = g.dst)
    GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY via DESC, suggested_id)::INTEGER AS place FROM counts)
SELECT user_id, place, suggested_id, via FROM ranked WHERE place <= 10
