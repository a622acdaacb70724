-- Task keys held by more than one row, with their ids ascending.
SELECT order_number, task_id, count(*) AS count, list_sort(list(id)) AS ids
FROM assemblies GROUP BY order_number, task_id HAVING count(*) > 1
