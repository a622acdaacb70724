-- Warning flags per non-blank department over all lines of tasks outside zone WH.
WITH l AS (SELECT p.*, greatest(0, p.quantity::BIGINT - p.collected_quantity::BIGINT) AS m
           FROM products p JOIN assemblies a ON p.assembly_id = a.id
           WHERE a.assembly_zone IS DISTINCT FROM 'WH' AND p.department_id IS NOT NULL AND p.department_id <> ''),
g AS (SELECT department_id, sum(m)::BIGINT AS tm,
             CASE WHEN sum(quantity) > 0 THEN 100.0 * sum(collected_quantity) / sum(quantity) ELSE 0 END AS cr
      FROM l GROUP BY department_id)
SELECT department_id, tm AS total_missing, cr AS collection_rate, tm > 500 AS high_missing, cr < 80 AS low_rate FROM g
