-- Graph vertices: persons (one row per id, smallest name then position) plus
-- every relation endpoint, missing ones as ('John Doe', 'Missing').
WITH chosen AS (
    SELECT id, name, position
    FROM (SELECT id, name, position,
                 row_number() OVER (PARTITION BY id ORDER BY name ASC NULLS FIRST, position ASC NULLS FIRST) AS rn
          FROM persons)
    WHERE rn = 1
),
ends AS (SELECT src AS id FROM relations UNION SELECT dst AS id FROM relations),
vtx AS (
    SELECT coalesce(c.id, e.id) AS id,
           CASE WHEN c.id IS NULL THEN 'John Doe' ELSE c.name END AS name,
           CASE WHEN c.id IS NULL THEN 'Missing' ELSE c.position END AS position,
           c.id IS NULL AS is_default
    FROM chosen c FULL OUTER JOIN ends e ON c.id = e.id
)
SELECT id, name, position, is_default FROM vtx
