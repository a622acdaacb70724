SELECT a.assembler, CASE WHEN coalesce(a.assembler, '') = '' THEN 'Не указан' ELSE a.assembler END AS label,
  coalesce(sum(greatest(0, p.quantity::BIGINT - p.collected_quantity)), 0)::BIGINT AS total_missing,
  coalesce(sum(greatest(0, p.quantity::BIGINT - p.collected_quantity)), 0) > 100 AS high_missing
FROM assemblies a LEFT JOIN products p ON p.assembly_id = a.id AND NOT p.black_list
WHERE a.assembly_zone IS DISTINCT FROM 'WH'
GROUP BY a.assembler
