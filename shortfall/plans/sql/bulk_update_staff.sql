-- Final active flag and work status of staff named by bulk actions of the admin log.
WITH log AS (SELECT DISTINCT * FROM admin_actions),
acts AS (SELECT TRY_CAST(trim(object_id, E' \t\n\r') AS BIGINT) AS sid, action, acted_at, action_id FROM log
         WHERE model = 'user' AND action IN ('activate', 'deactivate', 'set_working', 'set_vacation', 'set_sick')),
ok AS (SELECT * FROM acts WHERE sid IN (SELECT id FROM staff)),
g AS (SELECT sid, count(*) AS n,
             arg_max(action = 'activate', (acted_at, action_id)) FILTER (WHERE action IN ('activate', 'deactivate')) AS act,
             arg_max(CASE action WHEN 'set_working' THEN 'Работа' WHEN 'set_vacation' THEN 'Отпуск' ELSE 'Больничный' END,
                     (acted_at, action_id)) FILTER (WHERE action LIKE 'set\_%' ESCAPE '\') AS st
      FROM ok GROUP BY sid)
SELECT s.id, coalesce(g.act, s.is_active) AS is_active, coalesce(g.st, s.status_work) AS status_work, s.updated_at, g.n AS matched_actions
FROM staff s JOIN g ON g.sid = s.id
