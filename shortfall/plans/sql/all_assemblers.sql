-- Non-blank picker names in text order.
WITH d AS (SELECT DISTINCT assembler FROM assemblies WHERE assembler IS NOT NULL AND assembler <> '')
SELECT row_number() OVER (ORDER BY assembler)::INTEGER AS rank, assembler FROM d
