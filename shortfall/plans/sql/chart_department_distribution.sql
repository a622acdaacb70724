-- The 10 departments with the most lines, blanks kept.
WITH g AS (SELECT department_id, count(*) AS count, sum(greatest(0, quantity::BIGINT - collected_quantity::BIGINT))::BIGINT AS total_missing
           FROM products GROUP BY department_id)
SELECT row_number() OVER (ORDER BY count DESC, department_id NULLS FIRST)::INTEGER AS rank, department_id,
       'Отдел ' || coalesce(department_id, 'None') AS label, count, total_missing
FROM g ORDER BY rank LIMIT 10
