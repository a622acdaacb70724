-- Tasks holding any line of department '7', with the number of such lines.
SELECT a.id, a.order_number, a.task_id, count(*) AS matched_lines
FROM assemblies a JOIN products p ON p.assembly_id = a.id AND p.department_id = '7'
GROUP BY a.id, a.order_number, a.task_id
