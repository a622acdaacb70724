-- Pickers whose names hold the same words, whatever their order, case, white space and script.
WITH names AS (SELECT assembler, count(*) AS tasks FROM assemblies GROUP BY 1),
latin AS (SELECT *, replace(replace(replace(replace(replace(replace(replace(replace(replace(
                      translate(lower(assembler), 'абвгдеёзийклмнопрстуфхыэ', 'abvgdeeziyklmnoprstufhye'),
                      'ж', 'zh'), 'ц', 'ts'), 'ч', 'ch'), 'ш', 'sh'), 'щ', 'sch'), 'ю', 'yu'), 'я', 'ya'), 'ъ', ''), 'ь', '') AS name
          FROM names),
keyed AS (SELECT *, list_sort(list_filter(regexp_split_to_array(name, '[\s\x{85}\v\p{Z}]+'), lambda w: w <> '')) AS words FROM latin)
SELECT assembler,
       first_value(assembler) OVER (PARTITION BY words ORDER BY tasks DESC, encode(assembler)) AS picker_name,
       tasks, CAST(sum(tasks) OVER (PARTITION BY words) AS BIGINT) AS picker_tasks
FROM keyed WHERE len(words) > 0
