-- Per vertex, in-degree, out-degree and their sum.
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
i AS (SELECT dst AS id, count(*) AS c FROM relations GROUP BY dst),
o AS (SELECT src AS id, count(*) AS c FROM relations GROUP BY src)
SELECT vtx.id, coalesce(i.c, 0)::BIGINT AS in_degree, coalesce(o.c, 0)::BIGINT AS out_degree,
       (coalesce(i.c, 0) + coalesce(o.c, 0))::BIGINT AS degree
FROM vtx LEFT JOIN i ON vtx.id = i.id LEFT JOIN o ON vtx.id = o.id
