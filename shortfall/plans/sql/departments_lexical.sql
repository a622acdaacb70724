-- Non-blank departments in text order.
WITH d AS (SELECT DISTINCT department_id FROM products WHERE department_id IS NOT NULL AND department_id <> '')
SELECT row_number() OVER (ORDER BY department_id)::INTEGER AS rank, department_id FROM d
