-- Staff profile fields after the admin log's valid self-service patches, with the last patch time.
WITH log AS (SELECT DISTINCT * FROM admin_actions),
acts AS (SELECT TRY_CAST(trim(object_id, E' \t\n\r') AS BIGINT) AS sid, acted_at, action_id, field, nullif(value, '') AS v
         FROM log WHERE model = 'user' AND action = 'patch_profile'
           AND field IN ('photo', 'phone_number', 'birth_date', 'address', 'telegram')),
ok AS (SELECT * FROM acts
       WHERE sid IN (SELECT id FROM staff)
         AND NOT (field = 'phone_number' AND coalesce(length(v), 0) > 15)
         AND NOT (field = 'telegram' AND coalesce(length(v), 0) > 100)
         AND NOT (field = 'birth_date' AND v IS NOT NULL
                  AND NOT (regexp_full_match(v, '\d{4}-\d{2}-\d{2}') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL))),
last AS (SELECT sid, field, v FROM (
           SELECT *, row_number() OVER (PARTITION BY sid, field ORDER BY acted_at DESC, action_id DESC) AS rn FROM ok)
         WHERE rn = 1),
touched AS (SELECT sid, max(acted_at) AS updated_at FROM ok GROUP BY sid)
SELECT s.id,
  CASE WHEN ph.sid IS NOT NULL THEN ph.v ELSE s.photo END AS photo,
  CASE WHEN pn.sid IS NOT NULL THEN pn.v ELSE s.phone_number END AS phone_number,
  CASE WHEN bd.sid IS NOT NULL THEN CAST(bd.v AS DATE) ELSE s.birth_date END AS birth_date,
  CASE WHEN ad.sid IS NOT NULL THEN ad.v ELSE s.address END AS address,
  CASE WHEN tg.sid IS NOT NULL THEN tg.v ELSE s.telegram END AS telegram,
  t.updated_at
FROM staff s JOIN touched t ON t.sid = s.id
LEFT JOIN last ph ON ph.sid = s.id AND ph.field = 'photo'
LEFT JOIN last pn ON pn.sid = s.id AND pn.field = 'phone_number'
LEFT JOIN last bd ON bd.sid = s.id AND bd.field = 'birth_date'
LEFT JOIN last ad ON ad.sid = s.id AND ad.field = 'address'
LEFT JOIN last tg ON tg.sid = s.id AND tg.field = 'telegram'
