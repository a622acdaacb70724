-- Latest row per line key survives.
SELECT id, assembly_id, lm_code, quantity, collected_quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY assembly_id, lm_code, quantity, collected_quantity ORDER BY updated_at DESC, id DESC) AS rn
  FROM products) WHERE rn = 1
