-- Tasks deleted by the admin log, with the number of their lines removed.
WITH gone AS (SELECT DISTINCT TRY_CAST(trim(object_id, E' \t\n\r') AS BIGINT) AS id FROM admin_actions
              WHERE model = 'assembly' AND action = 'delete')
SELECT a.id AS assembly_id, a.order_number, a.task_id, (SELECT count(*) FROM products p WHERE p.assembly_id = a.id) AS products_removed
FROM assemblies a WHERE a.id IN (SELECT id FROM gone)
