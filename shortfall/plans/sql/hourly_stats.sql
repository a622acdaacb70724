-- Per local hour of day of tasks outside zone WH: count and mean roll-ups.
WITH r AS (SELECT assembly_id, count(*) AS pc, sum(greatest(0, quantity::BIGINT - collected_quantity::BIGINT)) AS tm
           FROM products WHERE NOT black_list GROUP BY assembly_id)
SELECT hour(timezone('Asia/Novosibirsk', a.created_at))::INTEGER AS hour, count(*) AS count,
       avg(coalesce(r.pc, 0)) AS avg_products, avg(coalesce(r.tm, 0)) AS avg_missing
FROM assemblies a LEFT JOIN r ON r.assembly_id = a.id WHERE a.assembly_zone IS DISTINCT FROM 'WH' GROUP BY 1
