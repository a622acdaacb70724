-- Countries, cities and stores removed by the admin log, cascades included.
WITH log AS (SELECT model, TRY_CAST(trim(object_id, E' \t\n\r') AS BIGINT) AS id FROM admin_actions WHERE action = 'delete'),
c AS (SELECT id FROM countries WHERE id IN (SELECT id FROM log WHERE model = 'country')),
ci AS (SELECT id FROM cities WHERE id IN (SELECT id FROM log WHERE model = 'city') OR country_id IN (SELECT id FROM c)),
s AS (SELECT id FROM stores WHERE id IN (SELECT id FROM log WHERE model = 'store') OR city_id IN (SELECT id FROM ci))
SELECT 'country' AS kind, id, name FROM countries WHERE id IN (SELECT id FROM c)
UNION ALL SELECT 'city', id, name FROM cities WHERE id IN (SELECT id FROM ci)
UNION ALL SELECT 'store', id, name FROM stores WHERE id IN (SELECT id FROM s)
