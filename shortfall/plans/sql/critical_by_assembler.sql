-- Critical lines per picker of the parent task.
WITH l AS (SELECT a.assembler, greatest(0, p.quantity::BIGINT - p.collected_quantity::BIGINT) AS m
           FROM products p JOIN assemblies a ON p.assembly_id = a.id WHERE a.assembly_zone IS DISTINCT FROM 'WH')
SELECT assembler, count(*) AS count, sum(m)::BIGINT AS total_missing FROM l WHERE m > 5 GROUP BY assembler
