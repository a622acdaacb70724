-- Shortage table for picker text 'анна', local dates 2025-11-01..2025-11-30, department '7'.
WITH a AS (SELECT * FROM assemblies
           WHERE NOT black_list AND assembly_zone IS DISTINCT FROM 'WH'
             AND contains(lower(assembler), lower('анна'))
             AND CAST(timezone('Asia/Novosibirsk', created_at) AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
             AND id IN (SELECT assembly_id FROM products WHERE department_id = '7')),
r AS (SELECT a.id AS assembly_id, p.id AS product_id, a.order_number, a.task_id,
             coalesce(nullif(a.assembly_zone, ''), '-') AS assembly_zone, coalesce(nullif(a.assembler, ''), 'Не указан') AS assembler,
             strftime(timezone('Asia/Novosibirsk', a.created_at), '%d.%m.%Y') AS created_date,
             strftime(timezone('Asia/Novosibirsk', a.created_at), '%H:%M') AS created_time,
             coalesce(nullif(p.lm_code, ''), '-') AS lm_code, coalesce(nullif(p.department_id, ''), '-') AS department_id,
             coalesce(nullif(p.title, ''), 'Без названия') AS title, p.quantity, p.collected_quantity,
             greatest(0, p.quantity::BIGINT - p.collected_quantity::BIGINT)::INTEGER AS missing_quantity,
             greatest(0, p.quantity::BIGINT - p.collected_quantity::BIGINT) > 5 AS is_critical, a.created_at
      FROM a JOIN products p ON p.assembly_id = a.id AND NOT p.black_list AND p.department_id = '7')
SELECT row_number() OVER (ORDER BY created_at DESC, order_number, task_id, assembly_id, missing_quantity DESC, product_id) AS row_number,
       assembly_id, product_id, order_number, task_id, assembly_zone, assembler, created_date, created_time, lm_code, department_id,
       title, quantity, collected_quantity, missing_quantity, is_critical
FROM r
