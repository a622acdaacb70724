-- The 15 (SKU, title) groups seen on the most lines.
WITH l AS (SELECT p.*, a.created_at AS pc FROM products p JOIN assemblies a ON p.assembly_id = a.id
           WHERE a.assembly_zone IS DISTINCT FROM 'WH'),
g AS (SELECT lm_code, title, count(*) AS total_occurrences,
             count(DISTINCT CAST(timezone('Asia/Novosibirsk', pc) AS DATE)) AS days_active, max(pc) AS last_seen
      FROM l GROUP BY lm_code, title)
SELECT row_number() OVER (ORDER BY total_occurrences DESC, lm_code NULLS FIRST, title NULLS FIRST)::INTEGER AS rank,
       lm_code, title, total_occurrences, days_active, total_occurrences // days_active AS avg_per_day, last_seen
FROM g ORDER BY rank LIMIT 15
