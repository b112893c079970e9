-- Per vertex, neighbours in either direction as (id, name, position), sorted.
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
),
pairs AS (SELECT src AS id, dst AS nid FROM relations UNION ALL SELECT dst AS id, src AS nid FROM relations),
nb AS (
    SELECT p.id,
           list({'id': v.id, 'name': v.name, 'position': v.position}
                ORDER BY v.id, v.name NULLS FIRST, v.position NULLS FIRST) AS neighbors
    FROM pairs p JOIN vtx v ON p.nid = v.id
    GROUP BY p.id
)
SELECT vtx.id, coalesce(nb.neighbors, []) AS neighbors FROM vtx LEFT JOIN nb ON vtx.id = nb.id
