-- Staff with dimension names and display labels.
SELECT s.id, s.username,
  CASE WHEN coalesce(s.first_name, '') <> '' AND coalesce(s.last_name, '') <> '' THEN s.last_name || ' ' || s.first_name
       WHEN coalesce(s.first_name, '') <> '' THEN s.first_name ELSE s.username END AS display_name,
  co.name AS country, ci.name AS city, r.name AS role, d.name AS department, st.name AS store,
  coalesce(nullif(concat_ws(', ', nullif(ci.name, ''), nullif(co.name, '')), ''), 'Не указано') AS location_label,
  coalesce(nullif(concat_ws(' | ', nullif(r.name, ''), 'отдел: ' || nullif(d.name, ''), 'магазин: ' || nullif(st.name, '')), ''), 'Не указано') AS work_label,
  s.status_work, s.is_active
FROM staff s LEFT JOIN countries co ON co.id = s.country_id LEFT JOIN cities ci ON ci.id = s.city_id
LEFT JOIN roles r ON r.id = s.role_id LEFT JOIN departments d ON d.id = s.department_id LEFT JOIN stores st ON st.id = s.store_id
