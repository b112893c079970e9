-- Per graph vertex, the triangles through it, ignoring direction and multiplicity.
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
simple AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM relations WHERE src <> dst),
tri AS (
    SELECT e1.u AS a, e1.v AS b, e2.v AS c
    FROM simple e1
    JOIN simple e2 ON e1.u = e2.u AND e1.v < e2.v
    JOIN simple e3 ON e3.u = e1.v AND e3.v = e2.v
),
per AS (SELECT id, count(*) AS t FROM (SELECT a AS id FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri) GROUP BY id)
SELECT vtx.id, coalesce(per.t, 0)::BIGINT AS triangles FROM vtx LEFT JOIN per ON vtx.id = per.id
