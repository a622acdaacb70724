-- Missing units and critical flag of every line.
SELECT id, greatest(0, quantity::BIGINT - collected_quantity::BIGINT)::INTEGER AS missing_quantity,
       greatest(0, quantity::BIGINT - collected_quantity::BIGINT) > 5 AS is_critical
FROM products
