-- Non-blank departments in numeric order; non-numbers last, ties by text.
WITH d AS (SELECT DISTINCT department_id FROM products WHERE department_id IS NOT NULL AND department_id <> '')
SELECT row_number() OVER (ORDER BY TRY_CAST(trim(department_id) AS BIGINT) NULLS LAST, department_id)::INTEGER AS rank, department_id FROM d
