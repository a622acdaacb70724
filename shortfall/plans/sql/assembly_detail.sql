-- Detail header of every task with counts over its lines not ignored.
WITH v AS (SELECT assembly_id, count(*) AS vp, count(*) FILTER (WHERE greatest(0, quantity::BIGINT - collected_quantity::BIGINT) > 5) AS cp,
                  sum(greatest(0, quantity::BIGINT - collected_quantity::BIGINT)) AS tm, sum(quantity) AS q, sum(collected_quantity) AS c
           FROM products WHERE NOT black_list GROUP BY assembly_id)
SELECT a.id, a.order_number, a.task_id,
       CASE a.status_str WHEN 'PARTIALLY_PICKED' THEN 'Частично собрано' WHEN 'PICKED' THEN 'Собрано' ELSE a.status_str END AS status_label,
       a.assembly_zone, a.assembler, a.created_at, coalesce(v.vp, 0) AS visible_products, coalesce(v.cp, 0) AS critical_products,
       coalesce(v.tm, 0)::BIGINT AS total_missing, CASE WHEN coalesce(v.q, 0) > 0 THEN 100.0 * v.c / v.q ELSE 0 END AS percent_collected
FROM assemblies a LEFT JOIN v ON v.assembly_id = a.id
