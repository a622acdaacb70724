-- Staff whose dimension keys name rows the admin log removes, with the keys after clearing.
WITH log AS (SELECT model, TRY_CAST(trim(object_id, E' \t\n\r') AS BIGINT) AS id FROM admin_actions WHERE action = 'delete'),
c AS (SELECT id FROM countries WHERE id IN (SELECT id FROM log WHERE model = 'country')),
ci AS (SELECT id FROM cities WHERE id IN (SELECT id FROM log WHERE model = 'city') OR country_id IN (SELECT id FROM c)),
s AS (SELECT id FROM stores WHERE id IN (SELECT id FROM log WHERE model = 'store') OR city_id IN (SELECT id FROM ci)),
r AS (SELECT id FROM roles WHERE id IN (SELECT id FROM log WHERE model = 'role')),
d AS (SELECT id FROM departments WHERE id IN (SELECT id FROM log WHERE model = 'department'))
SELECT id,
  CASE WHEN country_id IN (SELECT id FROM c) THEN NULL ELSE country_id END AS country_id,
  CASE WHEN city_id IN (SELECT id FROM ci) THEN NULL ELSE city_id END AS city_id,
  CASE WHEN store_id IN (SELECT id FROM s) THEN NULL ELSE store_id END AS store_id,
  CASE WHEN role_id IN (SELECT id FROM r) THEN NULL ELSE role_id END AS role_id,
  CASE WHEN department_id IN (SELECT id FROM d) THEN NULL ELSE department_id END AS department_id
FROM staff
WHERE country_id IN (SELECT id FROM c) OR city_id IN (SELECT id FROM ci) OR store_id IN (SELECT id FROM s)
   OR role_id IN (SELECT id FROM r) OR department_id IN (SELECT id FROM d)
