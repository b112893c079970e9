-- Lines containing each default term, as a literal case-sensitive substring.
SELECT 'dog' AS term, count(*) FILTER (WHERE contains(value, 'dog'))::BIGINT AS lines FROM corpus_lines
UNION ALL
SELECT 'good' AS term, count(*) FILTER (WHERE contains(value, 'good'))::BIGINT AS lines FROM corpus_lines
