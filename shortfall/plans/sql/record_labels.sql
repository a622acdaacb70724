-- Display labels of tasks and lines.
SELECT 'assembly' AS kind, id,
       coalesce(order_number, 'None') || ' - ' || coalesce(task_id, 'None') || ' (' || coalesce(assembler, 'None') || ')' AS label,
       NULL::VARCHAR AS parent_order, NULL::VARCHAR AS title_preview
FROM assemblies
UNION ALL
SELECT 'product', p.id, coalesce(p.lm_code, 'None') || ' - ' || coalesce(p.title, 'None'), a.order_number,
       CASE WHEN length(p.title) > 50 THEN substr(p.title, 1, 50) || '...' ELSE p.title END
FROM products p LEFT JOIN assemblies a ON a.id = p.assembly_id
