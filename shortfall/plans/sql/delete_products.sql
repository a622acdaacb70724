-- Per task losing lines to the admin log's deletes: lines lost and remaining roll-ups.
WITH gone AS (SELECT DISTINCT TRY_CAST(trim(object_id, E' \t\n\r') AS BIGINT) AS id FROM admin_actions
              WHERE model = 'product' AND action = 'delete'),
removed AS (SELECT * FROM products WHERE id IN (SELECT id FROM gone)),
remaining AS (SELECT * FROM products WHERE id NOT IN (SELECT id FROM gone WHERE id IS NOT NULL)),
lost AS (SELECT assembly_id, count(*) AS deleted_lines FROM removed GROUP BY assembly_id),
r AS (SELECT assembly_id, count(*) AS pc, sum(greatest(0, quantity::BIGINT - collected_quantity::BIGINT)) AS tm
      FROM remaining WHERE NOT black_list GROUP BY assembly_id)
SELECT lost.assembly_id, deleted_lines, coalesce(r.pc, 0) AS products_count, coalesce(r.tm, 0)::BIGINT AS total_missing_quantity
FROM lost LEFT JOIN r ON r.assembly_id = lost.assembly_id
