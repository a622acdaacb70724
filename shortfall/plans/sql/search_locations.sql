-- Dimension rows where both terms 'ново' and 'ск' occur (any case) in a searched column.
WITH rows AS (
  SELECT 'country' AS kind, id, name, [name] AS cols FROM countries
  UNION ALL SELECT 'city', c.id, c.name, [c.name, co.name] FROM cities c LEFT JOIN countries co ON co.id = c.country_id
  UNION ALL SELECT 'store', s.id, s.name, [s.name, s.address, ci.name] FROM stores s LEFT JOIN cities ci ON ci.id = s.city_id
  UNION ALL SELECT 'role', id, name, [name] FROM roles
  UNION ALL SELECT 'department', id, name, [name] FROM departments)
SELECT kind, id, name FROM rows
WHERE len(list_filter(cols, lambda x: coalesce(contains(lower(x), 'ново'), false))) > 0
  AND len(list_filter(cols, lambda x: coalesce(contains(lower(x), 'ск'), false))) > 0
