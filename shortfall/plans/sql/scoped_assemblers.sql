-- Distinct picker values of the shortage table's task scope.
SELECT DISTINCT assembler FROM assemblies
WHERE NOT black_list AND assembly_zone IS DISTINCT FROM 'WH' AND contains(lower(assembler), lower('анна'))
  AND CAST(timezone('Asia/Novosibirsk', created_at) AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
  AND id IN (SELECT assembly_id FROM products WHERE department_id = '7')
