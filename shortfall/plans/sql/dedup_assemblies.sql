-- Latest row per task key survives; lines of dropped rows go; roll-ups over what remains.
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY order_number, task_id ORDER BY updated_at DESC, id DESC) AS rn FROM assemblies),
kept AS (SELECT * FROM ranked WHERE rn = 1),
dropped AS (SELECT id FROM ranked WHERE rn > 1),
lines AS (SELECT * FROM products WHERE assembly_id NOT IN (SELECT id FROM dropped)),
r AS (SELECT assembly_id, count(*) AS pc, sum(greatest(0, quantity::BIGINT - collected_quantity::BIGINT)) AS tm
      FROM lines WHERE NOT black_list GROUP BY assembly_id)
SELECT k.id, k.order_number, k.task_id, coalesce(r.pc, 0) AS products_count, coalesce(r.tm, 0)::BIGINT AS total_missing_quantity
FROM kept k LEFT JOIN r ON r.assembly_id = k.id
