-- Two rows per edge, one per end.
SELECT src AS id, dst AS neighbor_id, 'out' AS direction, attr FROM relations
UNION ALL
SELECT dst AS id, src AS neighbor_id, 'in' AS direction, attr FROM relations
