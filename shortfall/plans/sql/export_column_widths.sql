-- Sheet column widths of the unfiltered export: min(max(longest text, header) + 2, 50) per column.
WITH lc AS (SELECT assembly_id, count(*) AS n FROM products GROUP BY assembly_id),
r AS (SELECT a.order_number AS c2, a.task_id AS c3, coalesce(nullif(a.assembly_zone, ''), '-') AS c4,
             coalesce(nullif(a.assembler, ''), 'Не указан') AS c5,
             strftime(timezone('UTC', a.created_at), '%d.%m.%Y') AS c6, strftime(timezone('UTC', a.created_at), '%H:%M') AS c7,
             CASE WHEN p.id IS NULL THEN '-' ELSE coalesce(nullif(p.lm_code, ''), '-') END AS c8,
             CASE WHEN p.id IS NULL THEN '-' ELSE coalesce(nullif(p.department_id, ''), '-') END AS c9,
             CASE WHEN p.id IS NULL THEN 'Нет товаров' ELSE coalesce(nullif(p.title, ''), 'Без названия') END AS c10,
             coalesce(greatest(0, p.quantity::BIGINT - p.collected_quantity::BIGINT), 0)::VARCHAR AS c11,
             a.status_str AS c12, coalesce(lc.n, 0)::VARCHAR AS c13
      FROM assemblies a LEFT JOIN products p ON p.assembly_id = a.id LEFT JOIN lc ON lc.assembly_id = a.id),
m AS (SELECT length(count(*)::VARCHAR) AS l1, max(length(c2)) AS l2, max(length(c3)) AS l3, max(length(c4)) AS l4,
             max(length(c5)) AS l5, max(length(c6)) AS l6, max(length(c7)) AS l7, max(length(c8)) AS l8,
             max(length(c9)) AS l9, max(length(c10)) AS l10, max(length(c11)) AS l11, max(length(c12)) AS l12,
             max(length(c13)) AS l13 FROM r),
cols AS (SELECT * FROM (VALUES
  (1, '№'), (2, 'Номер заказа'), (3, 'ID задачи'), (4, 'Зона сборки'), (5, 'Сборщик'), (6, 'Дата создания'),
  (7, 'Время создания'), (8, 'LM код'), (9, 'Отдел'), (10, 'Название товара'), (11, 'Не хватает'),
  (12, 'Статус'), (13, 'Количество товаров')) AS t(position, column_name))
SELECT cols.position::INTEGER AS position, cols.column_name,
       least(greatest(coalesce([l1, l2, l3, l4, l5, l6, l7, l8, l9, l10, l11, l12, l13][cols.position], 0),
                      length(cols.column_name)) + 2, 50)::INTEGER AS width
FROM cols, m
