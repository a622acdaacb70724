-- Per picker over tasks outside zone WH, from per-task roll-ups of lines not ignored.
WITH r AS (SELECT assembly_id, count(*) AS pc, sum(greatest(0, quantity::BIGINT - collected_quantity::BIGINT)) AS tm
           FROM products WHERE NOT black_list GROUP BY assembly_id),
a AS (SELECT a.assembler, a.created_at, coalesce(r.pc, 0) AS pc, coalesce(r.tm, 0) AS tm,
             hour(timezone('Asia/Novosibirsk', a.created_at)) AS h
      FROM assemblies a LEFT JOIN r ON r.assembly_id = a.id WHERE a.assembly_zone IS DISTINCT FROM 'WH'),
g AS (SELECT assembler, count(*) AS n, sum(pc)::BIGINT AS tp, sum(tm)::BIGINT AS tmi, avg(pc) AS ap,
             max(created_at) AS la, min(created_at) AS fa FROM a GROUP BY assembler),
hh AS (SELECT assembler, h, count(*) AS c, row_number() OVER (PARTITION BY assembler ORDER BY count(*) DESC, h) AS rn
       FROM a GROUP BY assembler, h)
SELECT g.assembler, n AS assembly_count, tp AS total_products, tmi AS total_missing, ap AS avg_products_per_assembly,
       la AS last_activity,
       CASE WHEN n > 1 THEN (epoch_us(la) - epoch_us(fa)) / 60000000.0 / (n - 1) END AS avg_time_between,
       hh.h::VARCHAR || ':00' AS peak_hour, hh.c AS peak_hour_count
FROM g JOIN hh ON g.assembler IS NOT DISTINCT FROM hh.assembler AND hh.rn = 1
