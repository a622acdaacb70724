-- Roll-ups of every task after the admin log's product flags (last in log order) and deletes.
WITH log AS (SELECT DISTINCT * FROM admin_actions),
acts AS (SELECT TRY_CAST(trim(object_id, E' \t\n\r') AS BIGINT) AS pid, acted_at, action_id, action FROM log
         WHERE model = 'product' AND action IN ('blacklist', 'unblacklist', 'delete')),
ok AS (SELECT * FROM acts WHERE pid IN (SELECT id FROM products)),
flags AS (SELECT pid, arg_max(action = 'blacklist', (acted_at, action_id)) AS flag FROM ok
          WHERE action <> 'delete' GROUP BY pid),
gone AS (SELECT DISTINCT pid FROM ok WHERE action = 'delete'),
p AS (SELECT p.assembly_id, p.quantity, p.collected_quantity, coalesce(f.flag, p.black_list) AS black_list
      FROM products p LEFT JOIN flags f ON f.pid = p.id WHERE p.id NOT IN (SELECT pid FROM gone)),
r AS (SELECT assembly_id, count(*) AS pc, sum(greatest(0, quantity::BIGINT - collected_quantity::BIGINT)) AS tm
      FROM p WHERE NOT black_list GROUP BY assembly_id)
SELECT a.id AS assembly_id, coalesce(r.pc, 0) AS products_count, coalesce(r.tm, 0)::BIGINT AS total_missing_quantity
FROM assemblies a LEFT JOIN r ON r.assembly_id = a.id
