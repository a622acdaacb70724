-- Number of critical lines of tasks outside zone WH.
SELECT count(*) AS critical_total FROM products p JOIN assemblies a ON p.assembly_id = a.id
WHERE a.assembly_zone IS DISTINCT FROM 'WH' AND greatest(0, p.quantity::BIGINT - p.collected_quantity::BIGINT) > 5
