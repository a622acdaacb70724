-- The 10 (SKU, title) groups with the most missing units on critical lines.
WITH l AS (SELECT p.*, greatest(0, p.quantity::BIGINT - p.collected_quantity::BIGINT) AS m
           FROM products p JOIN assemblies a ON p.assembly_id = a.id WHERE a.assembly_zone IS DISTINCT FROM 'WH'),
g AS (SELECT lm_code, title, count(*) AS count, sum(m)::BIGINT AS total_missing, count(DISTINCT assembly_id) AS assemblies
      FROM l WHERE m > 5 GROUP BY lm_code, title)
SELECT row_number() OVER (ORDER BY total_missing DESC, lm_code NULLS FIRST, title NULLS FIRST)::INTEGER AS rank, *
FROM g ORDER BY rank LIMIT 10
