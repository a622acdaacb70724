-- The 20 (SKU, title, department) groups with the most missing units.
WITH l AS (SELECT p.*, a.assembler, greatest(0, p.quantity::BIGINT - p.collected_quantity::BIGINT) AS m
           FROM products p JOIN assemblies a ON p.assembly_id = a.id WHERE a.assembly_zone IS DISTINCT FROM 'WH'),
g AS (SELECT lm_code, title, department_id, sum(m)::BIGINT AS total_missing, count(*) AS occurrences,
             sum(m) / count(*) AS avg_missing, max(m)::INTEGER AS max_missing,
             count(DISTINCT assembly_id) AS assemblies_count, count(DISTINCT assembler) AS assemblers_count
      FROM l GROUP BY lm_code, title, department_id)
SELECT row_number() OVER (ORDER BY total_missing DESC, lm_code NULLS FIRST, title NULLS FIRST, department_id NULLS FIRST)::INTEGER AS rank, *
FROM g ORDER BY rank LIMIT 20
