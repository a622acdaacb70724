WITH rows AS (
  SELECT 'country' AS kind, id, name, NULL::BIGINT AS parent_id FROM countries
  UNION ALL SELECT 'city', id, name, country_id FROM cities
  UNION ALL SELECT 'store', id, name, city_id FROM stores
  UNION ALL SELECT 'role', id, name, NULL FROM roles
  UNION ALL SELECT 'department', id, name, NULL FROM departments)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY parent_id NULLS LAST, name, id DESC) AS rank, id, name, parent_id
FROM rows
