-- Per vertex, the sorted ids of its neighbours in either direction.
WITH chosen AS (
    SELECT id, name, position
    FROM (SELECT id, name, position,
                 row_number() OVER (PARTITION BY id ORDER BY name ASC NULLS FIRST, position ASC NULLS FIRST) AS rn
          FROM persons)
    WHERE rn = 1
),
ends AS (SELECT src AS id FROM relations UNION SELECT dst AS id FROM relations),
vtx AS (SELECT coalesce(c.id, e.id) AS id FROM chosen c FULL OUTER JOIN ends e ON c.id = e.id),
pairs AS (SELECT src AS id, dst AS nid FROM relations UNION ALL SELECT dst AS id, src AS nid FROM relations),
nb AS (SELECT id, list(nid ORDER BY nid) AS ids FROM pairs GROUP BY id)
SELECT vtx.id, coalesce(nb.ids, []::BIGINT[]) AS ids FROM vtx LEFT JOIN nb ON vtx.id = nb.id
