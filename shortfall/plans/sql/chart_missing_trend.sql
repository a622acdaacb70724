-- Roll-up sums of all tasks per local creation day.
WITH r AS (SELECT assembly_id, count(*) AS pc, sum(greatest(0, quantity::BIGINT - collected_quantity::BIGINT)) AS tm
           FROM products WHERE NOT black_list GROUP BY assembly_id)
SELECT CAST(timezone('Asia/Novosibirsk', a.created_at) AS DATE) AS date,
       strftime(CAST(timezone('Asia/Novosibirsk', a.created_at) AS DATE), '%d.%m') AS label,
       coalesce(sum(r.tm), 0)::BIGINT AS total_missing, coalesce(sum(r.pc), 0)::BIGINT AS total_products
FROM assemblies a LEFT JOIN r ON r.assembly_id = a.id GROUP BY 1, 2
