-- Each repeated group of local day 2025-11-17 with every line of its SKU that day.
WITH l AS (SELECT p.*, a.order_number, a.assembler, a.created_at AS pc FROM products p JOIN assemblies a ON p.assembly_id = a.id
           WHERE a.assembly_zone IS DISTINCT FROM 'WH' AND CAST(timezone('Asia/Novosibirsk', a.created_at) AS DATE) = DATE '2025-11-17'),
g AS (SELECT lm_code, title, department_id FROM l GROUP BY lm_code, title, department_id HAVING count(*) > 1)
SELECT g.lm_code, g.title, g.department_id, l.id AS product_id, l.order_number,
       greatest(0, l.quantity::BIGINT - l.collected_quantity::BIGINT)::INTEGER AS missing_quantity,
       strftime(timezone('Asia/Novosibirsk', l.pc), '%H:%M') AS time, l.assembler
FROM g JOIN l ON g.lm_code = l.lm_code
