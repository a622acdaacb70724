-- Visits, sessions and known users per page and local day, over the visits that the 30 s debounce keeps.
WITH RECURSIVE req AS (SELECT DISTINCT * FROM page_requests),
t AS (SELECT * FROM req
      WHERE NOT (starts_with(path, '/admin/') OR starts_with(path, '/static/') OR starts_with(path, '/media/')
                 OR starts_with(path, '/undefined') OR starts_with(path, '/favicon.ico') OR starts_with(path, '/robots.txt')
                 OR starts_with(path, '/sitemap.xml')
                 OR regexp_matches(path, '(?i)(^/static/|^/media/|^/admin/|\.(css|js|jpg|jpeg|png|gif|ico|svg|woff|woff2|ttf|eot)$)'))
        AND x_requested_with IS DISTINCT FROM 'XMLHttpRequest'),
v AS (SELECT request_id, session_key, user_id,
             CASE WHEN regexp_matches(full_url, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)')
                  THEN lower(regexp_extract(full_url, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)', 1)) || '://'
                       || regexp_extract(full_url, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)', 2)
                       || regexp_replace(regexp_extract(full_url, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)', 3), ';[^/]*$', '')
                  ELSE regexp_replace(regexp_replace(full_url, '[?#].*$', ''), ';[^/]*$', '') END AS url,
             full_url,
             CASE WHEN coalesce(x_forwarded_for, '') <> ''
                  THEN regexp_replace(split_part(x_forwarded_for, ',', 1), '^\s+|\s+$', '', 'g') ELSE remote_addr END AS ip_address,
             coalesce(referer, '') AS referer, coalesce(user_agent, '') AS user_agent, method, ts AS timestamp, epoch_us(ts) AS us
      FROM t),
n AS (SELECT *, row_number() OVER (PARTITION BY session_key, url ORDER BY timestamp, request_id) AS rn FROM v),
walk(session_key, url, rn, last_kept, kept) AS (
  SELECT session_key, url, rn, us, true FROM n WHERE rn = 1
  UNION ALL
  SELECT n.session_key, n.url, n.rn,
         CASE WHEN n.us - w.last_kept >= 30000000 THEN n.us ELSE w.last_kept END,
         n.us - w.last_kept >= 30000000
  FROM walk w JOIN n ON n.session_key = w.session_key AND n.url = w.url AND n.rn = w.rn + 1),
visits AS (
  SELECT n.request_id, n.session_key, n.user_id, n.url, n.full_url, n.ip_address, n.referer, n.user_agent, n.method, n.timestamp
  FROM n JOIN walk w ON w.session_key = n.session_key AND w.url = n.url AND w.rn = n.rn
  WHERE w.kept AND length(n.session_key) <= 40 AND length(n.url) <= 500 AND length(n.full_url) <= 1000
    AND length(n.referer) <= 500 AND length(n.method) <= 10)
SELECT url, CAST(timezone('Asia/Novosibirsk', timestamp) AS DATE) AS date, count(*) AS visits,
       count(DISTINCT session_key) AS sessions, count(DISTINCT user_id) AS users
FROM visits GROUP BY ALL
