-- Per non-blank department over all lines of tasks outside zone WH.
WITH l AS (SELECT p.*, a.assembler, greatest(0, p.quantity::BIGINT - p.collected_quantity::BIGINT) AS m
           FROM products p JOIN assemblies a ON p.assembly_id = a.id
           WHERE a.assembly_zone IS DISTINCT FROM 'WH' AND p.department_id IS NOT NULL AND p.department_id <> '')
SELECT department_id, count(*) AS product_count, sum(m)::BIGINT AS total_missing, sum(quantity)::BIGINT AS total_required,
       sum(collected_quantity)::BIGINT AS total_collected, sum(m) / count(*) AS avg_missing,
       count(DISTINCT lm_code) AS unique_products, count(DISTINCT assembly_id) AS unique_assemblies,
       count(DISTINCT assembler) AS unique_assemblers,
       CASE WHEN sum(quantity) > 0 THEN 100.0 * sum(collected_quantity) / sum(quantity) ELSE 0 END AS collection_rate,
       count(*) / count(DISTINCT assembly_id) AS avg_per_assembly
FROM l GROUP BY department_id
