-- Every edge oriented from its smaller to its larger endpoint.
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, attr FROM relations
