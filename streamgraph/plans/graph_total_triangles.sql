-- Distinct triangles of the relations, ignoring direction and multiplicity.
WITH simple AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM relations WHERE src <> dst),
tri AS (
    SELECT e1.u AS a, e1.v AS b, e2.v AS c
    FROM simple e1
    JOIN simple e2 ON e1.u = e2.u AND e1.v < e2.v
    JOIN simple e3 ON e3.u = e1.v AND e3.v = e2.v
)
SELECT count(*)::BIGINT AS triangles FROM tri
