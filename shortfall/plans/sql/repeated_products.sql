-- (SKU, title, department) groups on more than one line of tasks created on local day 2025-11-17.
SELECT p.lm_code, p.title, p.department_id, count(*) AS today_count
FROM products p JOIN assemblies a ON p.assembly_id = a.id
WHERE a.assembly_zone IS DISTINCT FROM 'WH' AND CAST(timezone('Asia/Novosibirsk', a.created_at) AS DATE) = DATE '2025-11-17'
GROUP BY p.lm_code, p.title, p.department_id HAVING count(*) > 1
