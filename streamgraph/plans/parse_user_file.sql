-- Accepted user lines as (user_id, name).
WITH uf AS (
    SELECT CASE WHEN value = '' THEN ['']
                WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ','), ',') END AS f
    FROM user_lines
),
users AS (
    SELECT user_id, name FROM (
        SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
               f[2] AS name
        FROM uf)
    WHERE user_id IS NOT NULL AND name IS NOT NULL
)
SELECT user_id, name FROM users
