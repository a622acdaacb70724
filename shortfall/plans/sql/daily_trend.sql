-- Tasks outside zone WH created per local day.
SELECT CAST(timezone('Asia/Novosibirsk', created_at) AS DATE) AS date, count(*) AS count
FROM assemblies WHERE assembly_zone IS DISTINCT FROM 'WH' GROUP BY 1
