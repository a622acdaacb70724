-- Rows that break a rule under which they are saved; a NULL breaks none.
SELECT 'assemblies' AS table_name, id, 'empty' AS rule FROM assemblies
WHERE order_number = '' OR task_id = '' OR status_str = '' OR source_system = ''
UNION ALL
SELECT 'assemblies', id, 'too_long' FROM assemblies
WHERE length(order_number) > 50 OR length(task_id) > 100 OR length(status_str) > 50 OR length(assembly_zone) > 50
   OR length(assembler) > 255 OR length(source_system) > 100
UNION ALL
SELECT 'assemblies', id, 'duplicate_key' FROM assemblies
WHERE (order_number, task_id) IN (SELECT (order_number, task_id) FROM assemblies GROUP BY order_number, task_id HAVING count(*) > 1)
UNION ALL
SELECT 'products', id, 'empty' FROM products WHERE lm_code = ''
UNION ALL
SELECT 'products', id, 'too_long' FROM products
WHERE length(lm_code) > 50 OR length(department_id) > 10 OR length(source) > 100 OR length(image_url) > 500
UNION ALL
SELECT 'products', id, 'bad_url' FROM products
WHERE image_url <> '' AND NOT starts_with(lower(image_url), 'http://') AND NOT starts_with(lower(image_url), 'https://')
  AND NOT starts_with(lower(image_url), 'ftp://')
UNION ALL
SELECT 'products', id, 'over_collected' FROM products WHERE collected_quantity > quantity
UNION ALL
SELECT 'products', id, 'duplicate_key' FROM products
WHERE (assembly_id, lm_code, quantity, collected_quantity) IN (
  SELECT (assembly_id, lm_code, quantity, collected_quantity) FROM products
  GROUP BY assembly_id, lm_code, quantity, collected_quantity HAVING count(*) > 1)
UNION ALL
SELECT 'products', id, 'no_parent' FROM products WHERE assembly_id NOT IN (SELECT id FROM assemblies)
