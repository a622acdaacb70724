-- Last ignore flag per product from the admin log, with its task's fresh roll-ups.
WITH log AS (SELECT DISTINCT * FROM admin_actions),
acts AS (SELECT TRY_CAST(trim(object_id, E' \t\n\r') AS BIGINT) AS pid, acted_at, action_id, action = 'blacklist' AS flag
         FROM log WHERE model = 'product' AND action IN ('blacklist', 'unblacklist')),
f AS (SELECT pid, arg_max(flag, (acted_at, action_id)) AS flag FROM acts WHERE pid IN (SELECT id FROM products) GROUP BY pid),
np AS (SELECT p.id, p.assembly_id, coalesce(f.flag, p.black_list) AS black_list, p.quantity, p.collected_quantity
       FROM products p LEFT JOIN f ON f.pid = p.id),
r AS (SELECT assembly_id, count(*) AS pc, sum(greatest(0, quantity::BIGINT - collected_quantity::BIGINT)) AS tm
      FROM np WHERE NOT black_list GROUP BY assembly_id)
SELECT np.id AS product_id, np.assembly_id, np.black_list, coalesce(r.pc, 0) AS products_count,
       coalesce(r.tm, 0)::BIGINT AS total_missing_quantity
FROM np JOIN f ON f.pid = np.id LEFT JOIN r ON r.assembly_id = np.assembly_id
