-- Per file, the ten words with the highest TF-IDF.
WITH w AS (
    SELECT file_path, word, count(*)::BIGINT AS count
    FROM (SELECT file_path, unnest(string_split(value, ' ')) AS word FROM corpus_lines)
    WHERE word <> ''
    GROUP BY ALL
),
s AS (
    SELECT *, count(*) OVER (PARTITION BY word)::BIGINT AS files,
           round(count * ln((SELECT count(DISTINCT file_path) FROM corpus_lines) / files), 6) AS score
    FROM w
)
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY score DESC, word) AS place,
       word, count, files, score
FROM s
QUALIFY place <= 10
