-- Where the words of a phrase follow one another in a file, across lines too.
WITH split AS (
  SELECT file_path, line_no, list_filter(string_split(lower(value), ' '), lambda w: w != '') AS words FROM corpus_lines
),
words AS (
  SELECT file_path, line_no, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS word_no FROM split
),
following AS (
  SELECT *, lead(word, 1) OVER file AS second, lead(word, 2) OVER file AS third
  FROM words WINDOW file AS (PARTITION BY file_path ORDER BY line_no, word_no)
)
SELECT phrase, file_path, line_no, word_no
FROM following, unnest(['the dog', 'ok good', 'dog is good']) AS p(phrase)
WHERE phrase = word || ' ' || second OR phrase = word || ' ' || second || ' ' || third
