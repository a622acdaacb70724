-- Per local creation day of tasks outside zone WH: count and roll-up sums.
WITH r AS (SELECT assembly_id, count(*) AS pc, sum(greatest(0, quantity::BIGINT - collected_quantity::BIGINT)) AS tm
           FROM products WHERE NOT black_list GROUP BY assembly_id)
SELECT CAST(timezone('Asia/Novosibirsk', a.created_at) AS DATE) AS date, count(*) AS count,
       coalesce(sum(r.pc), 0)::BIGINT AS total_products, coalesce(sum(r.tm), 0)::BIGINT AS total_missing
FROM assemblies a LEFT JOIN r ON r.assembly_id = a.id WHERE a.assembly_zone IS DISTINCT FROM 'WH' GROUP BY 1
