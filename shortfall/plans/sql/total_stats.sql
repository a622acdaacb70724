-- Headline totals over tasks outside zone WH and all their lines.
WITH a AS (SELECT id FROM assemblies WHERE assembly_zone IS DISTINCT FROM 'WH'),
l AS (SELECT p.*, greatest(0, p.quantity::BIGINT - p.collected_quantity::BIGINT) AS m FROM products p JOIN a ON p.assembly_id = a.id),
s AS (SELECT count(*) AS tp, coalesce(sum(m), 0)::BIGINT AS tm, coalesce(sum(quantity), 0)::BIGINT AS tr,
             coalesce(sum(collected_quantity), 0)::BIGINT AS tc, count(*) FILTER (WHERE m > 5) AS cp,
             count(DISTINCT assembly_id) FILTER (WHERE NOT black_list) AS wp FROM l),
n AS (SELECT count(*) AS ta FROM a)
SELECT ta AS total_assemblies, tp AS total_products, wp AS assemblies_with_products, ta - wp AS assemblies_without_products,
       tm AS total_missing, tr AS total_required, tc AS total_collected,
       CASE WHEN tr > 0 THEN 100.0 * tc / tr ELSE 0 END AS collection_rate, cp AS critical_products,
       CASE WHEN tp > 0 THEN 100.0 * cp / tp ELSE 0 END AS critical_percentage,
       CASE WHEN ta > 0 THEN tp / ta ELSE 0 END AS avg_products_per_assembly
FROM s, n
