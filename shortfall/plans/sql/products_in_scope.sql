-- Lines of tasks outside zone WH with their parent's order, picker and creation time.
SELECT p.id, p.assembly_id, a.order_number, a.assembler, a.created_at AS parent_created_at, p.lm_code, p.department_id,
       p.title, p.quantity, p.collected_quantity,
       greatest(0, p.quantity::BIGINT - p.collected_quantity::BIGINT)::INTEGER AS missing_quantity,
       greatest(0, p.quantity::BIGINT - p.collected_quantity::BIGINT) > 5 AS is_critical, p.black_list
FROM products p JOIN assemblies a ON p.assembly_id = a.id WHERE a.assembly_zone IS DISTINCT FROM 'WH'
