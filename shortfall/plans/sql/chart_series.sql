-- The four charts as aligned labels and data series.
WITH r AS (SELECT assembly_id, count(*) AS pc, sum(greatest(0, quantity::BIGINT - collected_quantity::BIGINT)) AS tm
           FROM products WHERE NOT black_list GROUP BY assembly_id),
t AS (SELECT a.*, coalesce(r.pc, 0) AS pc, coalesce(r.tm, 0) AS tm, CAST(timezone('Asia/Novosibirsk', a.created_at) AS DATE) AS d
      FROM assemblies a LEFT JOIN r ON r.assembly_id = a.id),
daily AS (SELECT d, strftime(d, '%d.%m') AS label, count(*) AS n, sum(tm) AS missing, sum(pc) AS products FROM t GROUP BY d),
perf AS (SELECT assembler, coalesce(nullif(assembler, ''), 'Не указан') AS label, count(*) AS n, avg(pc) AS ap FROM t GROUP BY assembler
         ORDER BY n DESC, assembler NULLS FIRST LIMIT 10),
dept AS (SELECT department_id, 'Отдел ' || coalesce(department_id, 'None') AS label, count(*) AS n FROM products GROUP BY department_id
         ORDER BY n DESC, department_id NULLS FIRST LIMIT 10)
SELECT 'daily_assemblies' AS kind, list(label ORDER BY d) AS labels,
       [{'label': 'Количество сборок', 'data': list(n::DOUBLE ORDER BY d)}] AS series FROM daily
UNION ALL
SELECT 'assembler_performance', list(label ORDER BY n DESC, assembler NULLS FIRST),
       [{'label': 'Количество сборок', 'data': list(n::DOUBLE ORDER BY n DESC, assembler NULLS FIRST)},
        {'label': 'Среднее кол-во товаров', 'data': list(ap::DOUBLE ORDER BY n DESC, assembler NULLS FIRST)}] FROM perf
UNION ALL
SELECT 'department_distribution', list(label ORDER BY n DESC, department_id NULLS FIRST),
       [{'label': 'Количество товаров', 'data': list(n::DOUBLE ORDER BY n DESC, department_id NULLS FIRST)}] FROM dept
UNION ALL
SELECT 'missing_quantity_trend', list(label ORDER BY d),
       [{'label': 'Недостающее количество', 'data': list(missing::DOUBLE ORDER BY d)},
        {'label': 'Количество товаров', 'data': list(products::DOUBLE ORDER BY d)}] FROM daily
