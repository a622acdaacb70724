-- Children and users per dimension row, zero counts kept.
SELECT 'country' AS kind, c.id, c.name, (SELECT count(*) FROM cities x WHERE x.country_id = c.id) AS children,
       (SELECT count(*) FROM staff s WHERE s.country_id = c.id) AS users FROM countries c
UNION ALL SELECT 'city', c.id, c.name, (SELECT count(*) FROM stores x WHERE x.city_id = c.id),
       (SELECT count(*) FROM staff s WHERE s.city_id = c.id) FROM cities c
UNION ALL SELECT 'store', c.id, c.name, NULL, (SELECT count(*) FROM staff s WHERE s.store_id = c.id) FROM stores c
UNION ALL SELECT 'role', c.id, c.name, NULL, (SELECT count(*) FROM staff s WHERE s.role_id = c.id) FROM roles c
UNION ALL SELECT 'department', c.id, c.name, NULL, (SELECT count(*) FROM staff s WHERE s.department_id = c.id) FROM departments c
