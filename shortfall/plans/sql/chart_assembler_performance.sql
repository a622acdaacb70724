-- The 10 pickers with the most tasks (all zones), with mean roll-ups.
WITH r AS (SELECT assembly_id, count(*) AS pc, sum(greatest(0, quantity::BIGINT - collected_quantity::BIGINT)) AS tm
           FROM products WHERE NOT black_list GROUP BY assembly_id),
g AS (SELECT a.assembler, count(*) AS count, avg(coalesce(r.pc, 0)) AS avg_products, avg(coalesce(r.tm, 0)) AS avg_missing
      FROM assemblies a LEFT JOIN r ON r.assembly_id = a.id GROUP BY a.assembler)
SELECT row_number() OVER (ORDER BY count DESC, assembler NULLS FIRST)::INTEGER AS rank, assembler,
       coalesce(nullif(assembler, ''), 'Не указан') AS label, count, avg_products, avg_missing
FROM g ORDER BY rank LIMIT 10
