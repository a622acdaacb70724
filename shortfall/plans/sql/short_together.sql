WITH lacks AS (
    SELECT DISTINCT p.assembly_id, p.lm_code
    FROM products p JOIN assemblies a ON a.id = p.assembly_id
    WHERE a.assembly_zone IS DISTINCT FROM 'WH' AND p.quantity > p.collected_quantity
),
tasks AS (SELECT lm_code, count(*) AS n FROM lacks GROUP BY lm_code),
both_short AS (
    SELECT x.lm_code AS lm_code_a, y.lm_code AS lm_code_b, count(*) AS tasks_both
    FROM lacks x JOIN lacks y ON x.assembly_id = y.assembly_id AND x.lm_code < y.lm_code
    GROUP BY ALL HAVING count(*) >= 5
)
SELECT lm_code_a, lm_code_b, a.n AS tasks_a, b.n AS tasks_b, tasks_both,
       tasks_both * (SELECT count(DISTINCT assembly_id) FROM lacks)::DOUBLE / (a.n * b.n) AS lift
FROM both_short JOIN tasks a ON a.lm_code = lm_code_a JOIN tasks b ON b.lm_code = lm_code_b
WHERE lift > 1
