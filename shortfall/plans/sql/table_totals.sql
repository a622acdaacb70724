-- Rows of the shortage table and tasks in its scope (picker text 'анна', November 2025, department '7').
WITH a AS (SELECT * FROM assemblies
           WHERE NOT black_list AND assembly_zone IS DISTINCT FROM 'WH'
             AND contains(lower(assembler), lower('анна'))
             AND CAST(timezone('Asia/Novosibirsk', created_at) AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
             AND id IN (SELECT assembly_id FROM products WHERE department_id = '7'))
SELECT (SELECT count(*) FROM a JOIN products p ON p.assembly_id = a.id AND NOT p.black_list AND p.department_id = '7') AS total_rows,
       (SELECT count(*) FROM a) AS total_assemblies
