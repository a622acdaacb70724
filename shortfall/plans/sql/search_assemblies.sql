-- Tasks where both terms '70000001' and 'анна сев' occur (any case) in order, task or picker.
SELECT id, order_number, task_id, assembler FROM assemblies
WHERE (contains(lower(order_number), '70000001') OR contains(lower(task_id), '70000001') OR contains(lower(assembler), '70000001'))
  AND (contains(lower(order_number), 'анна сев') OR contains(lower(task_id), 'анна сев') OR contains(lower(assembler), 'анна сев'))
