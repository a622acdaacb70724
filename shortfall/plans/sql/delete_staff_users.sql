-- Staff deleted by the admin log, with the number of distinct requests whose user is cleared.
WITH gone AS (SELECT DISTINCT TRY_CAST(trim(object_id, E' \t\n\r') AS BIGINT) AS id FROM admin_actions
              WHERE model = 'user' AND action = 'delete'),
req AS (SELECT DISTINCT * FROM page_requests)
SELECT s.id, s.username, (SELECT count(*) FROM req WHERE req.user_id = s.id) AS requests_cleared
FROM staff s WHERE s.id IN (SELECT id FROM gone)
