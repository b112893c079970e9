-- Case-sensitive word counts: lines split on ' ' keeping leading and inner
-- empty tokens, dropping trailing ones; an empty line is one empty word.
SELECT word, count(*)::BIGINT AS count
FROM (
    SELECT unnest(CASE WHEN value = '' THEN ['']
                       WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END) AS word
    FROM corpus_lines
)
GROUP BY word
