-- All tasks per local creation day, labelled day.month.
SELECT CAST(timezone('Asia/Novosibirsk', created_at) AS DATE) AS date,
       strftime(CAST(timezone('Asia/Novosibirsk', created_at) AS DATE), '%d.%m') AS label, count(*) AS count
FROM assemblies GROUP BY 1, 2
