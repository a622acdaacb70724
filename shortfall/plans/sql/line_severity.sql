-- Severity class of every line.
WITH m AS (SELECT id, greatest(0, quantity::BIGINT - collected_quantity::BIGINT) AS m FROM products)
SELECT id, m::INTEGER AS missing_quantity, CASE WHEN m > 5 THEN 'critical' WHEN m > 0 THEN 'short' ELSE 'complete' END AS severity FROM m
