-- Rows 101 to 150 of the shortage table (picker text 'анна', November 2025, department '7').
WITH a AS (SELECT * FROM assemblies
           WHERE NOT black_list AND assembly_zone IS DISTINCT FROM 'WH'
             AND contains(lower(assembler), lower('анна'))
             AND CAST(timezone('Asia/Novosibirsk', created_at) AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
             AND id IN (SELECT assembly_id FROM products WHERE department_id = '7')),
r AS (SELECT a.id AS assembly_id, p.id AS product_id, a.order_number, a.task_id,
             coalesce(nullif(a.assembler, ''), 'Не указан') AS assembler, coalesce(nullif(p.lm_code, ''), '-') AS lm_code,
             greatest(0, p.quantity::BIGINT - p.collected_quantity::BIGINT)::INTEGER AS missing_quantity, a.created_at
      FROM a JOIN products p ON p.assembly_id = a.id AND NOT p.black_list AND p.department_id = '7'),
n AS (SELECT row_number() OVER (ORDER BY created_at DESC, order_number, task_id, assembly_id, missing_quantity DESC, product_id) AS row_number, * FROM r)
SELECT row_number, assembly_id, product_id, order_number, assembler, lm_code, missing_quantity FROM n WHERE row_number BETWEEN 101 AND 150
