-- The 10 local (date, hour) slots with the most critical lines.
WITH l AS (SELECT timezone('Asia/Novosibirsk', a.created_at) AS lt, greatest(0, p.quantity::BIGINT - p.collected_quantity::BIGINT) AS m
           FROM products p JOIN assemblies a ON p.assembly_id = a.id WHERE a.assembly_zone IS DISTINCT FROM 'WH'),
g AS (SELECT CAST(lt AS DATE) AS date, hour(lt)::INTEGER AS hour, count(*) AS count FROM l WHERE m > 5 GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY count DESC, date, hour)::INTEGER AS rank, date, hour, count FROM g ORDER BY rank LIMIT 10
