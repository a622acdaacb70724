-- Line keys held by more than one row, with their ids ascending.
SELECT assembly_id, lm_code, quantity, collected_quantity, count(*) AS count, list_sort(list(id)) AS ids
FROM products GROUP BY assembly_id, lm_code, quantity, collected_quantity HAVING count(*) > 1
