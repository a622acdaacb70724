-- Fresh roll-ups of every task row over its lines not ignored.
WITH r AS (SELECT assembly_id, count(*) AS pc, sum(greatest(0, quantity::BIGINT - collected_quantity::BIGINT)) AS tm
           FROM products WHERE NOT black_list GROUP BY assembly_id)
SELECT a.id AS assembly_id, coalesce(r.pc, 0) AS products_count, coalesce(r.tm, 0)::BIGINT AS total_missing_quantity
FROM assemblies a LEFT JOIN r ON r.assembly_id = a.id
