-- All staff, newest joined first, with the names of what they belong to.
SELECT row_number() OVER (ORDER BY s.date_joined DESC, s.id DESC) AS rank, s.id, s.username,
       CASE WHEN s.first_name <> '' AND s.last_name <> '' THEN s.last_name || ' ' || s.first_name
            WHEN s.first_name <> '' THEN s.first_name ELSE s.username END AS display_name,
       s.email, r.name AS role, d.name AS department, st.name AS store, s.status_work,
       ci.name || ' (' || cc.name || ')' AS city, co.name AS country, s.is_active, s.is_staff
FROM staff s
LEFT JOIN roles r ON r.id = s.role_id
LEFT JOIN departments d ON d.id = s.department_id
LEFT JOIN stores st ON st.id = s.store_id
LEFT JOIN cities ci ON ci.id = s.city_id
LEFT JOIN countries cc ON cc.id = ci.country_id
LEFT JOIN countries co ON co.id = s.country_id
