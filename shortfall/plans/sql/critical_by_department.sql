-- Critical lines (more than 5 missing) per department, blanks kept.
WITH l AS (SELECT p.department_id, greatest(0, p.quantity::BIGINT - p.collected_quantity::BIGINT) AS m
           FROM products p JOIN assemblies a ON p.assembly_id = a.id WHERE a.assembly_zone IS DISTINCT FROM 'WH')
SELECT department_id, count(*) AS count, sum(m)::BIGINT AS total_missing, sum(m) / count(*) AS avg_missing
FROM l WHERE m > 5 GROUP BY department_id
